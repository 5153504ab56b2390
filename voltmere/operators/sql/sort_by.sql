SELECT id, device_id, timestamp, battery_state, charger, battery_level
FROM samples
ORDER BY device_id, timestamp, id
