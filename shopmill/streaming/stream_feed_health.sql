SELECT date_trunc('hour', received_ts) AS arrival_hour,
       count(*) AS n_deliveries,
       count(*) - count(event_ts) AS n_no_time,
       count(*) FILTER (event_ts > received_ts + INTERVAL 5 MINUTE) AS n_future_time,
       count(*) FILTER (received_ts > event_ts + INTERVAL 1 HOUR) AS n_late,
       max(epoch_us(received_ts) - epoch_us(event_ts)) // 1000000 AS max_delay_seconds
FROM activity_log
GROUP BY arrival_hour
