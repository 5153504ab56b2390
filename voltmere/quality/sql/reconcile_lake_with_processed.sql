SELECT
    date, count(*) AS processed_rows, count(*) FILTER (published) AS published_rows,
    count(DISTINCT device_id) AS processed_devices,
    count(DISTINCT device_id) FILTER (published) AS published_devices,
    avg(level) AS processed_level, avg(level) FILTER (published) AS published_level,
    bool_and(published) AS complete
FROM (
    SELECT
        date, device_id, if(battery_level BETWEEN 0 AND 100, battery_level, NULL) AS level,
        ('samples/' || source_file) IN (SELECT object_name FROM lake_objects) AS published
    FROM keyed
)
GROUP BY date
