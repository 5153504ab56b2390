SELECT
    battery_state AS from_state, next_battery_state AS to_state, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY battery_state) AS probability,
    avg(seconds) AS avg_gap_seconds
FROM history
WHERE seconds <= 3600 AND battery_state IS NOT NULL AND next_battery_state IS NOT NULL
GROUP BY battery_state, next_battery_state
