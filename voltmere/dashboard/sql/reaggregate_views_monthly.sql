SELECT
    date_trunc('month', date)::DATE AS month_start, charger, battery_state, count(*) AS days,
    sum(records)::BIGINT AS records, sum(devices)::BIGINT AS device_days,
    avg(level) AS mean_daily_level
FROM (
    SELECT
        date, charger, battery_state, count(*) AS records, count(DISTINCT device_id) AS devices,
        round(100 * sum(battery_level) / count(battery_level)) / 100 AS level
    FROM samples
    WHERE charger IS NOT NULL AND battery_state IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
