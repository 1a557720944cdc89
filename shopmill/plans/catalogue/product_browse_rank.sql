WITH RECURSIVE viewed AS (
    SELECT DISTINCT event_id, device_id, product_id, event_ts
    FROM activity_log
    WHERE lower(trim(event_type, ' ')) = 'view'
      AND device_id IS NOT NULL AND product_id IS NOT NULL AND event_ts IS NOT NULL
), moves AS (
    SELECT lag(product_id) OVER own AS source, product_id AS target
    FROM viewed
    WINDOW own AS (PARTITION BY device_id ORDER BY event_ts, event_id)
    QUALIFY source <> target AND event_ts <= lag(event_ts) OVER own + INTERVAL 30 MINUTE
), shares AS MATERIALIZED (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM moves
    GROUP BY source, target
), nodes AS MATERIALIZED (
    SELECT product_id, product_id NOT IN (SELECT source FROM shares) AS is_dead_end,
           count(*) OVER ()::DOUBLE AS n
    FROM (SELECT source AS product_id FROM shares UNION SELECT target FROM shares)
), ranks (iteration, product_id, is_dead_end, n, score) AS (
    SELECT 0, product_id, is_dead_end, n, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, product_id, is_dead_end, n,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(score * is_dead_end::INTEGER) OVER () / n)
    FROM ranks
    LEFT JOIN (
        SELECT target, sum(score * share) AS received
        FROM ranks
        JOIN shares ON source = product_id
        GROUP BY target
    ) ON target = product_id
    WHERE iteration < 20
)
SELECT product_id, score FROM ranks WHERE iteration = 20
