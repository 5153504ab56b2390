SELECT id, device_id, timestamp, battery_state, charger, battery_level
FROM samples
WHERE battery_state = 'Discharging' AND charger = 'unplugged'
