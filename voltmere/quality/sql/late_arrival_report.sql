SELECT
    delivered_at, date, (delivered_at::DATE - date)::INT AS days_late,
    count(*) FILTER (NOT known) AS new_rows, count(*) FILTER (known) AS known_rows,
    count(DISTINCT device_id) AS unique_devices
FROM (
    SELECT DISTINCT
        *, timestamp::DATE AS date,
        id IN (SELECT id FROM samples_raw) OR EXISTS (
            FROM sample_updates earlier
            WHERE earlier.id = this.id AND earlier.delivered_at < this.delivered_at
        ) AS known
    FROM sample_updates this
    WHERE timestamp IS NOT NULL AND device_id IS NOT NULL
)
GROUP BY ALL
