WITH used AS (
    SELECT DISTINCT event_id, account_id, event_ts, lower(trim(event_type, ' ')) AS event_type
    FROM activity_log
    WHERE account_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT event_id, account_id, event_ts,
       count(*) FILTER (event_type = 'view') OVER (
           PARTITION BY account_id ORDER BY event_ts
           RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
       ) AS n_views
FROM used
QUALIFY event_type = 'purchase'
