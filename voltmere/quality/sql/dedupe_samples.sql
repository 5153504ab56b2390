SELECT first_id AS id, first_file AS source_file, device_id, timestamp, battery_level, copies, distinct_ids
FROM (
    SELECT
        * EXCLUDE (id, source_file), min(id) AS first_id, arg_min(source_file, id) AS first_file,
        count(*) AS copies, count(DISTINCT id) AS distinct_ids
    FROM keyed
    GROUP BY ALL
)
