SELECT * FROM devices WHERE brand <> ''
