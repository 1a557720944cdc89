WITH tagged AS (
    SELECT DISTINCT product_id, lower(trim(unnest(tags), ' ')) AS tag FROM products
), sold AS (
    SELECT product_id, quantity, coalesce(channel, '') AS channel
    FROM (SELECT DISTINCT * FROM order_lines)
    JOIN shop_orders USING (order_id)
    WHERE quantity > 0
)
SELECT tag,
       coalesce(sum(quantity) FILTER (channel = 'web'), 0)::BIGINT AS web_units,
       coalesce(sum(quantity) FILTER (channel = 'app'), 0)::BIGINT AS app_units,
       coalesce(sum(quantity) FILTER (channel = 'phone'), 0)::BIGINT AS phone_units,
       coalesce(sum(quantity) FILTER (channel = 'kiosk'), 0)::BIGINT AS kiosk_units,
       coalesce(sum(quantity) FILTER (channel NOT IN ('web', 'app', 'phone', 'kiosk')), 0)::BIGINT
           AS other_units
FROM tagged
LEFT JOIN sold USING (product_id)
WHERE tag <> ''
GROUP BY tag
