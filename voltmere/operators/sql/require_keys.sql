SELECT id, device_id, timestamp, battery_state, charger, battery_level FROM keyed
