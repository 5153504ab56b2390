SELECT
    grouping(date, charger, battery_state, network_type)::INT AS rolled_up,
    date, charger, battery_state, network_type,
    count(*) AS records, count(DISTINCT device_id) AS unique_devices,
    avg(battery_level) FILTER (battery_level BETWEEN 0 AND 100) AS avg_battery_level
FROM samples
GROUP BY CUBE (date, charger, battery_state, network_type)
HAVING count(*) > 0
