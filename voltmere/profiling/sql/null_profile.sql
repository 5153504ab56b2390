SELECT
    column_name, table_rows - count(cell) AS missing_rows,
    round(10000 * missing_rows / nullif(table_rows, 0)) / 100 AS missing_pct
FROM declared_columns
JOIN (SELECT 'samples_raw' AS table_name, count(*) AS table_rows FROM samples_raw) USING (table_name)
LEFT JOIN raw_cells USING (table_name, column_name)
GROUP BY column_name, table_rows
HAVING missing_pct > 0
