SELECT
    timestamp, device_id::VARCHAR AS device_id, battery_state, charger, battery_level, cpu_usage,
    memory_free, memory_used, date_trunc('month', date)::DATE AS range_start
FROM samples
