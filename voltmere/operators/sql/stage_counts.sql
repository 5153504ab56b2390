SELECT 'raw' AS stage, count(*) AS row_count, 39 AS column_count FROM samples_raw
UNION ALL
SELECT 'cleaned', count(*), 42 FROM samples
UNION ALL
SELECT 'devices', count(*), 8 FROM devices
