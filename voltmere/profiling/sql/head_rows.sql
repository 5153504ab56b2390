SELECT
    row_number() OVER (ORDER BY id)::INT AS position, position <= 5 AS in_preview,
    id, device_id, timestamp, battery_state, charger, battery_level
FROM samples_raw
QUALIFY position <= 50000
