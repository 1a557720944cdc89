WITH counts AS (
    SELECT date_trunc('hour', event_ts) AS hour_start, lower(trim(event_type, ' ')) AS kind,
           count(DISTINCT event_id) AS n
    FROM activity_log
    WHERE event_ts <= received_ts AND kind IN ('search', 'view', 'cart', 'purchase', 'error')
    GROUP BY ALL
), hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM counts
), judged AS (
    SELECT hour_start, kind, coalesce(n, 0) AS n_events,
           list(coalesce(n, 0)) OVER (
               PARTITION BY kind, hour(hour_start) ORDER BY hour_start
               ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS history
    FROM hours
    CROSS JOIN (SELECT DISTINCT kind FROM counts)
    LEFT JOIN counts USING (hour_start, kind)
    QUALIFY len(history) = 28
), based AS (
    SELECT *, list_median(history) AS baseline FROM judged
)
SELECT hour_start, kind AS event_type, n_events, baseline,
       list_median([abs(past - baseline) FOR past IN history]) AS spread,
       (n_events - baseline) / greatest(1.4826 * spread, sqrt(baseline), 1) AS score
FROM based
WHERE n_events <> baseline AND abs(score) > 5
