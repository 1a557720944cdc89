WITH daily AS (
    SELECT product_id, placed_ts::DATE AS sale_date, sum(quantity) AS units
    FROM (SELECT DISTINCT * FROM order_lines)
    JOIN shop_orders USING (order_id)
    WHERE product_id IS NOT NULL AND quantity > 0 AND placed_ts IS NOT NULL
    GROUP BY product_id, sale_date
), calendar AS (
    SELECT DISTINCT product_id, sale_date + unnest([0, 1, 2, 3, 4, 5, 6]) AS sale_date FROM daily
)
SELECT product_id, sale_date, coalesce(daily.units, 0)::BIGINT AS units,
       sum(daily.units) OVER (
           PARTITION BY product_id ORDER BY sale_date
           RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW
       )::BIGINT AS units_7d
FROM calendar
LEFT JOIN daily USING (product_id, sale_date)
