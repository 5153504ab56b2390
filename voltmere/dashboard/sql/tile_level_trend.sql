SELECT
    filter_id, date, battery_state,
    round(100 * sum(battery_level) / count(*)) / 100 AS avg_battery_level,
    count(DISTINCT device_id) AS unique_devices
FROM samples JOIN ranges ON date BETWEEN first_day AND last_day
WHERE battery_state IS NOT NULL AND battery_level IS NOT NULL
GROUP BY ALL
