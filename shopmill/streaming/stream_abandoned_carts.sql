WITH used AS (
    SELECT DISTINCT event_id, device_id, product_id, event_ts,
           lower(trim(event_type, ' ')) AS event_type
    FROM activity_log
    WHERE device_id IS NOT NULL AND product_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT event_id, device_id, product_id, event_ts
FROM used cart
WHERE event_type = 'cart' AND NOT EXISTS (
    SELECT 1 FROM used p
    WHERE p.event_type = 'purchase'
      AND p.device_id = cart.device_id AND p.product_id = cart.product_id
      AND p.event_ts BETWEEN cart.event_ts AND cart.event_ts + INTERVAL 1 HOUR
)
