WITH used AS (
    SELECT DISTINCT event_id, device_id, event_ts
    FROM activity_log
    WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
), paused AS (
    SELECT *, lag(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts, event_id) AS before
    FROM used
), numbered AS (
    SELECT *, count(*) FILTER (event_ts > before + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY device_id ORDER BY event_ts, event_id) AS session_number
    FROM paused
)
SELECT device_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS n_events
FROM numbered
GROUP BY device_id, session_number
