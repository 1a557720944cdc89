WITH used AS (
    SELECT DISTINCT event_id, event_ts::DATE AS event_date, product_id,
           lower(trim(event_type, ' ')) AS event_type
    FROM activity_log
    WHERE event_ts IS NOT NULL
)
SELECT event_date, c.category_id, c.category_name,
       count(*) FILTER (event_type = 'view') AS n_views,
       count(*) FILTER (event_type = 'cart') AS n_carts,
       count(*) FILTER (event_type = 'purchase') AS n_purchases
FROM used
LEFT JOIN products p USING (product_id)
LEFT JOIN categories c ON c.category_id = p.category_id
WHERE event_type IN ('view', 'cart', 'purchase')
GROUP BY event_date, c.category_id, c.category_name
