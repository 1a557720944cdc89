WITH deciding AS (
    SELECT * FROM account_updates
    WHERE op IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_ts DESC, update_id DESC) = 1
)
SELECT account_id, changed_ts AS deleted_ts,
       (SELECT count(*) FROM activity_log e WHERE e.account_id = d.account_id) AS events_removed,
       (SELECT count(*) FROM shop_orders o WHERE o.account_id = d.account_id) AS orders_blanked
FROM deciding d
WHERE op = 'delete'
