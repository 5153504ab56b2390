SELECT column_name, distinct_values, rank, text_value, number_value, occurrences
FROM ranked_values
WHERE table_name = 'samples_raw' AND distinct_values BETWEEN 2 AND 50 AND rank <= 3
