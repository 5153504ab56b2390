SELECT
    device_id, hour_start, id AS sample_id, battery_level, battery_state, charger,
    (epoch_us(hour_start) - epoch_us(timestamp)) / 1e6 AS age_seconds
FROM (
    SELECT *, date_trunc('hour', timestamp) + to_hours(unnest(range(7))) AS hour_start
    FROM samples
    WHERE battery_level BETWEEN 0 AND 100
)
WHERE age_seconds >= 0 AND age_seconds < 6 * 3600
QUALIFY row_number() OVER (PARTITION BY device_id, hour_start ORDER BY timestamp DESC, id DESC) = 1
