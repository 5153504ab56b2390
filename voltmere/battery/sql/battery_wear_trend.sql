WITH pairs AS (
    SELECT
        *, lead(battery_level) OVER device AS next_level, lead(charger) OVER device AS next_charger,
        (epoch_us(lead(timestamp) OVER device) - epoch_us(timestamp)) / 3600e6 AS hours
    FROM (
        SELECT DISTINCT * FROM battery_history
        WHERE device_id IS NOT NULL AND year(timestamp) BETWEEN 2000 AND 2030
    )
    WINDOW device AS (PARTITION BY device_id ORDER BY timestamp, id)
), unplugged AS (
    SELECT
        *, greatest(battery_level - next_level, 0) AS fall,
        hours * sum(fall) OVER like_use / sum(hours) OVER like_use AS expected
    FROM pairs
    WHERE hours > 0 AND hours <= 1 AND charger = 'unplugged' AND next_charger = 'unplugged'
        AND battery_level BETWEEN 0 AND 100 AND next_level BETWEEN 0 AND 100
    WINDOW like_use AS (PARTITION BY device_id, screen_on, network_type, power_saver_enabled)
), months AS (
    SELECT
        device_id, date_trunc('month', timestamp)::DATE AS month, count(*) AS step_count,
        sum(fall) / sum(hours) AS drain_per_hour,
        sum(fall) / nullif(sum(expected), 0) AS relative_drain
    FROM unplugged
    GROUP BY ALL
), slopes AS (
    SELECT
        device_id,
        round(12 * regr_slope(relative_drain, 12 * year(month) + month(month)), 9) AS wear_per_year
    FROM (SELECT *, unnest(range(step_count)) FROM months WHERE relative_drain IS NOT NULL)
    GROUP BY device_id
    HAVING count(DISTINCT month) > 1
)
FROM months LEFT JOIN slopes USING (device_id)
