SELECT id, device_id, timestamp, date, battery_state, charger, battery_level, delivered_at
FROM current_samples
