SELECT
    device_id, count(sample_id) AS sample_rows, count(*) - sample_rows AS device_rows,
    sample_rows * device_rows AS joined_rows, count(DISTINCT nullif(brand, '')) AS brands,
    CASE
        WHEN device_rows = 0 THEN 'orphan'
        WHEN brands > 1 THEN 'conflicting'
        WHEN device_rows > 1 THEN 'repeated'
        WHEN sample_rows = 0 THEN 'silent'
        ELSE 'ok'
    END AS status
FROM (
    SELECT device_id, id AS sample_id FROM samples
    UNION ALL BY NAME
    SELECT id AS device_id, brand FROM devices
)
GROUP BY device_id
