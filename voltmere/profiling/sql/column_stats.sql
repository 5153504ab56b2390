SELECT
    column_name, count(cell) AS value_count, count(DISTINCT cell) AS distinct_values,
    any_value(text_value) FILTER (data_type IN ('string', 'boolean')) AS top_value,
    avg(number) AS mean_value, min(number) AS min_value, max(number) AS max_value,
    min(if(data_type = 'timestamp_ntz', cell, NULL))::TIMESTAMP AS min_time,
    max(if(data_type = 'timestamp_ntz', cell, NULL))::TIMESTAMP AS max_time
FROM declared_columns
LEFT JOIN raw_cells USING (table_name, column_name, data_type)
LEFT JOIN (FROM ranked_values WHERE rank = 1) USING (table_name, column_name)
WHERE table_name = 'samples_raw'
GROUP BY column_name
