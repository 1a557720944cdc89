WITH used AS (
    SELECT device_id, product_id, event_ts::DATE AS event_date, event_ts,
           lower(trim(event_type, ' ')) AS event_type
    FROM activity_log
    WHERE device_id IS NOT NULL AND product_id IS NOT NULL AND event_ts IS NOT NULL
), viewed AS (
    SELECT *, min(event_ts) FILTER (event_type = 'view')
                  OVER (PARTITION BY device_id, product_id, event_date) AS first_view
    FROM used
), carted AS (
    SELECT *, min(event_ts) FILTER (event_type = 'cart' AND event_ts >= first_view)
                  OVER (PARTITION BY device_id, product_id, event_date) AS first_cart
    FROM viewed
    WHERE first_view IS NOT NULL
), journeys AS (
    SELECT event_date, min(first_cart) AS first_cart,
           min(event_ts) FILTER (event_type = 'purchase' AND event_ts >= first_cart) AS purchase
    FROM carted
    GROUP BY device_id, product_id, event_date
)
SELECT event_date, count(*) AS n_viewed, count(first_cart) AS n_carted,
       count(purchase) AS n_purchased, count(purchase) / count(*) AS conversion
FROM journeys
GROUP BY event_date
