WITH tidy AS (
    SELECT DISTINCT event_id, event_ts, received_ts, device_id,
           lower(trim(event_type, ' ')) AS event_type,
           CASE WHEN json_valid(props) THEN props END AS props
    FROM activity_log
)
SELECT event_id,
       CASE WHEN event_ts IS NULL THEN 'no_time'
            WHEN event_ts > received_ts + INTERVAL 5 MINUTE THEN 'future_time'
            WHEN coalesce(event_type, '') NOT IN ('search', 'view', 'cart', 'purchase', 'error')
                THEN 'bad_type'
            WHEN device_id IS NULL THEN 'no_device'
            ELSE 'ok' END AS outcome,
       event_ts::DATE AS event_date,
       event_type,
       CASE WHEN json_type(props, '$.platform') = 'VARCHAR'
            THEN json_extract_string(props, '$.platform') END AS platform,
       CASE WHEN json_type(props, '$.app.build') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract_string(props, '$.app.build') AS INTEGER) END AS app_build
FROM tidy
