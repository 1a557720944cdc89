WITH used AS (
    SELECT DISTINCT event_id, time_bucket(INTERVAL 30 MINUTE, event_ts) AS half_hour,
           lower(trim(event_type, ' ')) AS event_type
    FROM activity_log
    WHERE event_ts IS NOT NULL
), windowed AS (
    SELECT unnest([half_hour, half_hour - INTERVAL 30 MINUTE]) AS window_start, event_type
    FROM used
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, event_type, count(*) AS n_events
FROM windowed
GROUP BY window_start, event_type
