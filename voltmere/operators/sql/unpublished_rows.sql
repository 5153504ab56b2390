SELECT
    'samples/' || source_file AS object_name,
    id, device_id, timestamp, battery_state, charger, battery_level
FROM keyed
WHERE ('samples/' || source_file) NOT IN (SELECT object_name FROM lake_objects)
