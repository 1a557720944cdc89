SELECT date_trunc('hour', event_ts) AS hour_start, lower(trim(event_type, ' ')) AS event_type,
       count(*) AS n_events, avg(latency_ms) FILTER (latency_ms >= 0) AS mean_latency_ms
FROM (SELECT DISTINCT event_id, event_ts, event_type, latency_ms FROM activity_log)
WHERE event_ts IS NOT NULL
GROUP BY 1, 2
