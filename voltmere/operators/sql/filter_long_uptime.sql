SELECT id, device_id, timestamp, battery_state, charger, battery_level, up_time
FROM samples
WHERE up_time > 86400
