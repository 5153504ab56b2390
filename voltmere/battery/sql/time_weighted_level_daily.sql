WITH spans AS (
    SELECT
        device_id, battery_state, battery_level, timestamp AS since,
        least(next_timestamp, timestamp + INTERVAL 1 HOUR) AS until,
        unnest([date, date + 1]) AS day
    FROM history
    WHERE next_timestamp IS NOT NULL AND battery_state IS NOT NULL AND battery_level BETWEEN 0 AND 100
)
SELECT
    day AS date, battery_state, sum(held) AS hours,
    sum(held * battery_level) / sum(held) AS weighted_level,
    count(DISTINCT device_id) AS unique_devices
FROM (
    SELECT *, (epoch_us(least(until, day + 1)) - epoch_us(greatest(since, day))) / 3600e6 AS held
    FROM spans
)
WHERE held > 0
GROUP BY ALL
