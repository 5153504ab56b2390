SELECT table_name, column_name, rank, text_value, number_value, occurrences
FROM ranked_values
WHERE rank <= 3
