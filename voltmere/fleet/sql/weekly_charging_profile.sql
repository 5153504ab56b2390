SELECT
    isodow(date)::INT AS weekday, hour, count(*) AS records,
    count(DISTINCT device_id) AS unique_devices,
    count(*) FILTER (charger IN ('ac', 'usb', 'wireless')) / count(*) AS plugged_share,
    count(*) FILTER (battery_level BETWEEN 0 AND 15) / count(*) AS low_share,
    avg(battery_level) FILTER (battery_level BETWEEN 0 AND 100) AS avg_battery_level
FROM samples
GROUP BY ALL
