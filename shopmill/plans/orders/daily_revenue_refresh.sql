WITH worth AS (
    SELECT order_id,
           sum(quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount, 0.00))) AS net
    FROM (SELECT DISTINCT * FROM order_lines)
    GROUP BY order_id
)
SELECT placed_ts::DATE AS order_date, currency, count(*) AS n_orders,
       count(*) FILTER (received_ts::DATE > placed_ts::DATE) AS n_late,
       coalesce(sum(net), 0)::DECIMAL(38, 4) AS revenue
FROM shop_orders
LEFT JOIN worth USING (order_id)
WHERE placed_ts IS NOT NULL
GROUP BY order_date, currency
