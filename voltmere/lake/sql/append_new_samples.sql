SELECT
    delivered_at, count(*) AS rows_read, count(*) FILTER (rejected) AS rejected_rows,
    count(*) FILTER (NOT rejected AND attempt = 1 AND NOT stored) AS appended_rows,
    rows_read - rejected_rows - appended_rows AS skipped_rows,
    (SELECT count(*) FROM samples) + sum(appended_rows) OVER (ORDER BY delivered_at)::BIGINT
        AS lake_rows
FROM (
    SELECT
        delivered_at, timestamp IS NULL OR device_id IS NULL AS rejected,
        row_number() OVER (PARTITION BY id, rejected ORDER BY delivered_at) AS attempt,
        id IN (SELECT id FROM samples) AS stored
    FROM sample_updates
)
GROUP BY delivered_at
