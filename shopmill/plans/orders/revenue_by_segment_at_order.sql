WITH worth AS (
    SELECT order_id,
           sum(quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount, 0.00))) AS net
    FROM (SELECT DISTINCT * FROM order_lines)
    GROUP BY order_id
), segmented AS (
    SELECT order_id, placed_ts, currency,
           CASE WHEN u.op IS NULL THEN a.segment WHEN u.op <> 'delete' THEN u.segment END AS segment
    FROM shop_orders o
    LEFT JOIN accounts a ON a.account_id = o.account_id
    LEFT JOIN account_updates u
           ON u.account_id = o.account_id AND u.changed_ts <= o.placed_ts
          AND u.op IN ('insert', 'update', 'delete')
    WHERE placed_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_ts DESC, update_id DESC) = 1
)
SELECT date_trunc('month', placed_ts)::DATE AS order_month, segment, currency,
       count(*) AS n_orders, coalesce(sum(net), 0)::DECIMAL(38, 4) AS revenue
FROM segmented
LEFT JOIN worth USING (order_id)
GROUP BY order_month, segment, currency
