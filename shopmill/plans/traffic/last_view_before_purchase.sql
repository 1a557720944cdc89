WITH used AS (
    SELECT DISTINCT event_id, account_id, event_ts, product_id,
           lower(trim(event_type, ' ')) AS event_type
    FROM activity_log
    WHERE account_id IS NOT NULL AND event_ts IS NOT NULL
), last_views AS (
    SELECT * FROM used
    WHERE event_type = 'view'
    QUALIFY row_number() OVER (PARTITION BY account_id, event_ts ORDER BY event_id DESC) = 1
)
SELECT p.event_id, p.account_id,
       v.event_id AS view_event_id, v.event_ts AS view_ts, v.product_id AS view_product_id
FROM used p
ASOF LEFT JOIN last_views v ON p.account_id = v.account_id AND p.event_ts > v.event_ts
WHERE p.event_type = 'purchase'
