WITH used AS (
    SELECT device_id, account_id, event_ts::DATE AS event_date,
           lower(trim(event_type, ' ')) AS event_type,
           count(*) OVER (PARTITION BY device_id, event_ts::DATE) AS n_that_day
    FROM (SELECT DISTINCT event_id, device_id, account_id, event_ts, event_type FROM activity_log)
    WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT device_id, min(event_date) AS first_date, max(event_date) AS last_date,
       count(DISTINCT event_date) AS active_days,
       max(n_that_day) AS peak_daily_events,
       count(*) AS n_events,
       count(account_id) AS n_signed_in,
       count(*) FILTER (event_type IN ('cart', 'purchase')) AS n_shopping,
       n_signed_in = 0 AND n_shopping = 0
           AND (active_days >= 14 AND n_events >= 100 OR peak_daily_events >= 500) AS is_crawler
FROM used
GROUP BY device_id
