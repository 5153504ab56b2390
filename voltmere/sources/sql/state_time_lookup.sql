SELECT id, device_id, timestamp, battery_state, charger, battery_level
FROM samples
WHERE battery_state = 'Charging' AND date BETWEEN '2024-02-01' AND '2024-02-07'
