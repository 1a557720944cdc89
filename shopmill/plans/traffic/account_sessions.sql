WITH used AS (
    SELECT DISTINCT event_id, account_id, event_ts, event_type, url
    FROM activity_log
    WHERE account_id IS NOT NULL AND event_ts IS NOT NULL
), paused AS (
    SELECT *, lag(event_ts) OVER (PARTITION BY account_id ORDER BY event_ts, event_id) AS before
    FROM used
), numbered AS (
    SELECT *, count(*) FILTER (before IS NULL OR event_ts > before + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY account_id ORDER BY event_ts, event_id) AS session_number
    FROM paused
)
SELECT account_id, session_number, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
       first(url ORDER BY event_ts, event_id) AS entry_url,
       count(*) AS n_events,
       count(*) FILTER (lower(trim(event_type, ' ')) = 'purchase') AS n_purchases
FROM numbered
GROUP BY account_id, session_number
