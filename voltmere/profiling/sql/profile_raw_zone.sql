SELECT
    table_name, column_name, data_type, table_rows,
    table_rows - count(cell) AS missing_rows, count(DISTINCT cell) AS distinct_values,
    regexp_matches(lower(column_name), 'time|date|created|day|hour') AS partition_candidate,
    distinct_values BETWEEN 2 AND 50 AS cluster_candidate
FROM declared_columns
JOIN (
    SELECT 'samples_raw' AS table_name, count(*) AS table_rows FROM samples_raw
    UNION ALL
    SELECT 'devices', count(*) FROM devices
) USING (table_name)
LEFT JOIN raw_cells USING (table_name, column_name, data_type)
GROUP BY table_name, column_name, data_type, table_rows
