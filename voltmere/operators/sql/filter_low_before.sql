SELECT id, device_id, timestamp, battery_state, charger, battery_level
FROM samples
WHERE battery_level <= 15 AND hour < 18
