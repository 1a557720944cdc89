WITH used AS (
    SELECT DISTINCT event_id, device_id, event_ts, lower(trim(event_type, ' ')) AS event_type,
           CASE WHEN json_valid(props) THEN props END AS props
    FROM activity_log
    WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
), searches AS (
    SELECT event_id, device_id, event_ts,
           lead(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts, event_id) AS next_ts,
           CASE WHEN json_type(props, '$.query') = 'VARCHAR'
                THEN nullif(lower(trim(json_extract_string(props, '$.query'), ' ')), '') END AS term
    FROM used
    WHERE event_type = 'search'
), outcomes AS (
    SELECT term, list(e.event_type) AS types
    FROM searches s
    LEFT JOIN used e
           ON e.device_id = s.device_id
          AND e.event_ts BETWEEN s.event_ts AND s.event_ts + INTERVAL 30 MINUTE
          AND e.event_ts < coalesce(s.next_ts, 'infinity')
    GROUP BY s.event_id, term
)
SELECT term, count(*) AS n_searches,
       count(*) FILTER (list_contains(types, 'view')) AS n_viewed,
       count(*) FILTER (list_contains(types, 'cart')) AS n_carted,
       count(*) FILTER (list_contains(types, 'purchase')) AS n_purchased,
       n_purchased / n_searches AS conversion
FROM outcomes
GROUP BY term
