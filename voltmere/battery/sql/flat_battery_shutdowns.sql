SELECT
    id, device_id, timestamp AS last_seen, battery_level,
    lead(timestamp) OVER device AS next_seen, lead(charger) OVER device AS next_charger,
    greatest((epoch_us(next_seen) - epoch_us(timestamp)) / 1e6 - lead(up_time) OVER device, 0)
        AS off_seconds
FROM (SELECT DISTINCT * FROM samples WHERE year BETWEEN 2000 AND 2030 AND up_time >= 0)
WINDOW device AS (PARTITION BY device_id ORDER BY timestamp, id)
QUALIFY charger = 'unplugged' AND battery_level BETWEEN 0 AND 5
    AND lead(up_time) OVER device
        < greatest(up_time, (epoch_us(next_seen) - epoch_us(timestamp)) / 1e6)
