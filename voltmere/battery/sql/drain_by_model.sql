SELECT
    brand, model, count(DISTINCT device_id) AS devices, count(*) AS step_count, sum(hours) AS hours,
    sum(level_drop) / sum(hours) AS drain_per_hour,
    CASE WHEN drain_per_hour > 0 THEN 100 / drain_per_hour END AS full_battery_hours
FROM drain_steps JOIN (SELECT DISTINCT id AS device_id, brand, model FROM devices) USING (device_id)
WHERE brand <> '' AND model <> ''
GROUP BY brand, model
