SELECT
    brand, count(DISTINCT device_id) AS devices,
    round(sum(up_time) / (360 * count(*))) / 10 AS avg_uptime_hours
FROM samples JOIN devices ON devices.id = device_id
WHERE (battery_state, charger) = ('Discharging', 'unplugged') AND up_time > 86400 AND brand <> ''
GROUP BY brand
ORDER BY 2 DESC, brand
LIMIT 3
