SELECT
    date, battery_state,
    -- Scaling before dividing keeps exact halves exact.
    round(100 * sum(battery_level) / count(*)) / 100 AS avg_battery_level,
    round(sum(up_time) / (360 * count(up_time))) / 10 AS avg_uptime_hours,
    count(*) AS records, count(DISTINCT device_id) AS unique_devices
FROM samples
WHERE battery_state IS NOT NULL AND battery_level IS NOT NULL
GROUP BY ALL
