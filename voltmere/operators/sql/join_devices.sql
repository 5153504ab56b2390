SELECT
    samples.id AS sample_id, device_id, timestamp, battery_state, battery_level,
    brand, model, os_version
FROM samples JOIN devices ON devices.id = device_id
