WITH snapshots AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-02-01', '2024-07-01', INTERVAL 1 MONTH)) AS taken
), versions AS (
    SELECT taken, account_id, segment, op, changed_ts, update_id
    FROM snapshots JOIN account_updates ON changed_ts < taken AND received_ts < taken
    WHERE op IN ('insert', 'update', 'delete')
    UNION ALL
    SELECT taken, account_id, segment, 'insert', NULL, NULL FROM snapshots, accounts
), live AS (
    SELECT taken, account_id, segment
    FROM versions
    QUALIFY op <> 'delete' AND 1 = row_number() OVER (
        PARTITION BY taken, account_id ORDER BY changed_ts DESC NULLS LAST, update_id DESC)
), ordered AS (
    SELECT taken, account_id, count(*) AS n_orders, max(placed_ts) AS last_order_ts
    FROM snapshots JOIN shop_orders ON placed_ts < taken AND received_ts < taken
    GROUP BY ALL
), active AS (
    SELECT taken, account_id, count(DISTINCT event_id) AS n_events,
           count(DISTINCT event_ts::DATE) AS n_days, count(DISTINCT product_id) AS n_products
    FROM snapshots
    JOIN activity_log
      ON event_ts >= taken - INTERVAL 28 DAY AND event_ts < taken AND received_ts < taken
    GROUP BY ALL
)
SELECT taken::DATE AS snapshot_date, account_id, segment, coalesce(n_orders, 0) AS n_orders,
       last_order_ts, coalesce(n_events, 0) AS n_events_28d,
       coalesce(n_days, 0) AS active_days_28d, coalesce(n_products, 0) AS n_products_28d
FROM live
LEFT JOIN ordered USING (taken, account_id)
LEFT JOIN active USING (taken, account_id)
