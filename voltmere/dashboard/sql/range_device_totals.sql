SELECT
    filter_id, count(id) AS records, count(DISTINCT device_id) AS unique_devices,
    count(DISTINCT date) AS days,
    avg(battery_level) FILTER (battery_level BETWEEN 0 AND 100) AS avg_battery_level,
    median(battery_level) FILTER (battery_level BETWEEN 0 AND 100) AS median_battery_level
FROM ranges LEFT JOIN samples ON date BETWEEN first_day AND last_day
GROUP BY filter_id
