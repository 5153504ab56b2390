SELECT id, device_id, timestamp, battery_state, charger, battery_level
FROM samples
WHERE charger IS NOT NULL AND battery_state IS NOT NULL
