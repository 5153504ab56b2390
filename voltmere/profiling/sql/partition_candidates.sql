SELECT table_name, column_name, data_type, first(cell ORDER BY row_id, number, cell) AS example
FROM declared_columns LEFT JOIN raw_cells USING (table_name, column_name, data_type)
WHERE table_name IN ('samples_raw', 'devices')
  AND regexp_matches(lower(column_name), 'time|date|created|day|hour')
GROUP BY ALL
