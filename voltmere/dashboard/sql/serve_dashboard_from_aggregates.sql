WITH facts AS (
    SELECT *, timestamp::DATE AS date
    FROM (FROM samples_raw UNION ALL BY NAME FROM sample_updates)
    JOIN (VALUES ('initial'), ('refreshed')) phases(phase)
        ON delivered_at IS NULL OR phase = 'refreshed'
    JOIN ranges ON timestamp::DATE BETWEEN first_day AND last_day
    WHERE device_id IS NOT NULL AND battery_state IS NOT NULL
)
SELECT
    phase, filter_id, 'state_by_charger' AS tile, NULL::DATE AS date, charger, battery_state,
    count(*) AS records,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY phase, filter_id, charger) AS pct
FROM facts
WHERE charger IS NOT NULL
GROUP BY phase, filter_id, charger, battery_state
UNION ALL BY NAME
SELECT
    phase, filter_id, 'level_trend' AS tile, date, battery_state,
    round(100 * sum(battery_level) / count(*)) / 100 AS avg_battery_level,
    count(DISTINCT device_id) AS unique_devices
FROM facts
WHERE battery_level IS NOT NULL
GROUP BY phase, filter_id, date, battery_state
