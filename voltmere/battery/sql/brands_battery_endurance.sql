WITH marked AS (
    SELECT
        *,
        (charger = lag(charger) OVER device
            AND timestamp <= lag(timestamp) OVER device + INTERVAL 1 HOUR) IS NOT TRUE AS opens
    FROM history
    WHERE charger IN ('unplugged', 'ac', 'usb', 'wireless')
    WINDOW device AS (PARTITION BY device_id ORDER BY timestamp, id)
),
endurance AS (
    SELECT device_id, max(epoch_us(timestamp) - epoch_us(run_start)) / 3600e6 AS run_hours
    FROM (
        SELECT
            *,
            max(timestamp) FILTER (opens) OVER (PARTITION BY device_id ORDER BY timestamp, id)
                AS run_start
        FROM marked
    )
    WHERE charger = 'unplugged'
    GROUP BY device_id
)
SELECT
    brand, count(*) AS devices, count(*) FILTER (run_hours > 24) AS devices_over_24h,
    avg(run_hours) AS avg_endurance_hours, max(run_hours) AS max_endurance_hours
FROM endurance JOIN device_brands USING (device_id)
GROUP BY brand
