SELECT DISTINCT event_id, event_ts, received_ts, account_id, device_id, event_type FROM activity_log
