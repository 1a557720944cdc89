WITH counted (rule_name, n_rows, n_failed) AS (
    SELECT 'event_repeated', count(*), count(*) - count(DISTINCT event_id) FROM activity_log
    UNION ALL
    SELECT 'event_no_time', count(*), count(*) - count(event_ts) FROM activity_log
    UNION ALL
    SELECT 'event_unknown_product', count(*),
           count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM products))
    FROM activity_log
    UNION ALL
    SELECT 'order_no_time', count(*), count(*) - count(placed_ts) FROM shop_orders
    UNION ALL
    SELECT 'order_unknown_account', count(*),
           count(account_id) FILTER (account_id NOT IN (
               SELECT account_id FROM accounts UNION SELECT account_id FROM account_updates))
    FROM shop_orders
    UNION ALL
    SELECT 'order_no_lines', count(*),
           count(*) FILTER (order_id NOT IN (SELECT order_id FROM order_lines))
    FROM shop_orders
    UNION ALL
    SELECT 'line_repeated', count(*), count(*) - count(DISTINCT line_id) FROM order_lines
    UNION ALL
    SELECT 'line_unknown_order', count(*),
           count(*) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders))
    FROM order_lines
    UNION ALL
    SELECT 'line_bad_quantity', count(*), count(*) FILTER (quantity IS NULL OR quantity < 1)
    FROM order_lines
    UNION ALL
    SELECT 'line_bad_price', count(*), count(*) FILTER (unit_price IS NULL OR unit_price < 0)
    FROM order_lines
)
SELECT *, n_failed / nullif(n_rows, 0) AS failed_share FROM counted
