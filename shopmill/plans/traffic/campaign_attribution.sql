WITH used AS (
    SELECT DISTINCT event_id, device_id, event_ts, lower(trim(event_type, ' ')) AS event_type,
           split_part(url, '#', 1) AS address
    FROM activity_log
    WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
), sourced AS (
    SELECT *, lower(substr(list_filter(
                  string_split(substr(address, strpos(address, '?') + 1), '&'),
                  lambda piece: starts_with(piece, 'utm_source='))[1], 12)) AS utm_source
    FROM used
    WHERE contains(address, '?')
), touches AS (
    SELECT * FROM sourced
    WHERE utm_source <> ''
    QUALIFY row_number() OVER (PARTITION BY device_id, event_ts ORDER BY event_id DESC) = 1
)
SELECT CASE WHEN t.event_ts >= p.event_ts - INTERVAL 168 HOUR THEN t.utm_source END AS utm_source,
       count(*) AS n_purchases,
       count(DISTINCT p.device_id) AS n_devices
FROM used p
ASOF LEFT JOIN touches t ON p.device_id = t.device_id AND p.event_ts >= t.event_ts
WHERE p.event_type = 'purchase'
GROUP BY 1
