WITH used AS (
    SELECT DISTINCT event_id, event_ts, received_ts FROM activity_log WHERE event_ts <= received_ts
), fronts AS (
    SELECT event_ts, max(event_ts) OVER (
               ORDER BY received_ts
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
           ) AS front
    FROM used
), counted AS (
    SELECT wait_minutes,
           (SELECT count(*) FROM used) AS n_events,
           (SELECT count(*) FROM fronts WHERE front > event_ts + to_minutes(wait_minutes))
               AS n_too_late
    FROM (VALUES (1), (10), (60), (1440), (10080)) AS waits (wait_minutes)
)
SELECT *, n_too_late / nullif(n_events, 0) AS late_share FROM counted
