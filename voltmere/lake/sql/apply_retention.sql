SELECT * FROM lake_objects WHERE stored_at::DATE > DATE '2024-06-19' - 90
