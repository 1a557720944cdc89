WITH worth AS (
    SELECT order_id, count(*) AS n_lines,
           sum(quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount, 0.00))) AS net
    FROM (SELECT DISTINCT * FROM order_lines)
    WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
    GROUP BY order_id
), totals AS (
    SELECT order_id, coalesce(n_lines, 0) AS n_lines, coalesce(net, 0)::DECIMAL(38, 4) AS net,
           CASE WHEN currency = 'EUR' THEN 1 ELSE (
               SELECT eur_rate FROM fx_rates r
               WHERE r.currency = o.currency AND rate_date <= placed_ts::DATE
                 AND eur_rate IS NOT NULL
               ORDER BY rate_date DESC, rate_id DESC
               LIMIT 1
           ) END::DECIMAL(10, 6) AS eur_rate,
           ship_to.country AS ship_country
    FROM shop_orders o
    LEFT JOIN worth USING (order_id)
)
SELECT order_id, n_lines, net, eur_rate,
       round(net * eur_rate, 2)::DECIMAL(38, 2) AS net_eur, ship_country
FROM totals
