WITH facts AS (
    SELECT
        *, timestamp::DATE AS date,
        count(delivered_at) OVER (PARTITION BY timestamp::DATE) > 0 AS refreshed
    FROM (FROM samples_raw UNION ALL BY NAME FROM sample_updates)
    WHERE timestamp IS NOT NULL AND device_id IS NOT NULL
)
SELECT
    date, battery_state,
    round(100 * sum(battery_level) / count(*)) / 100 AS avg_battery_level,
    round(sum(up_time) / (360 * count(up_time))) / 10 AS avg_uptime_hours,
    count(*) AS records, count(DISTINCT device_id) AS unique_devices, refreshed
FROM facts
WHERE battery_state IS NOT NULL AND battery_level IS NOT NULL
GROUP BY ALL
