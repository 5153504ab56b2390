WITH marked AS (
    SELECT
        *,
        (charger = lag(charger) OVER device
            AND timestamp <= lag(timestamp) OVER device + INTERVAL 1 HOUR) IS NOT TRUE AS opens
    FROM history
    WHERE battery_level BETWEEN 0 AND 100 AND charger IN ('unplugged', 'ac', 'usb', 'wireless')
    WINDOW device AS (PARTITION BY device_id ORDER BY timestamp, id)
)
SELECT
    device_id, session_number, charger, min(timestamp) AS start_time, max(timestamp) AS end_time,
    first(battery_level ORDER BY timestamp, id) AS start_level,
    last(battery_level ORDER BY timestamp, id) AS end_level,
    (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_seconds, count(*) AS records
FROM (
    SELECT
        *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY timestamp, id) AS session_number
    FROM marked
)
GROUP BY device_id, session_number, charger
