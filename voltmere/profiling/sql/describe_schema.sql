SELECT * FROM declared_columns
