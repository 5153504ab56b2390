SELECT
    object_name, size_bytes, (DATE '2024-06-19' - stored_at::DATE)::INT AS age_days,
    age_days >= 90 AS expired, count(id) AS sample_rows
FROM lake_objects LEFT JOIN keyed ON object_name = 'samples/' || source_file
GROUP BY object_name, size_bytes, stored_at
