SELECT
    device_id, count(*) AS records, count(*) FILTER (uptime < previous_uptime) AS reboots,
    max(uptime) / 3600 AS max_uptime_hours,
    coalesce(sum(previous_level - level) FILTER (level < previous_level), 0) / 100 AS full_cycles
FROM (
    SELECT
        *,
        lag(uptime IGNORE NULLS) OVER device AS previous_uptime,
        lag(level IGNORE NULLS) OVER device AS previous_level
    FROM (
        SELECT
            device_id, timestamp, id, if(up_time >= 0, up_time, NULL) AS uptime,
            if(battery_level BETWEEN 0 AND 100, battery_level, NULL) AS level
        FROM history
    )
    WINDOW device AS (PARTITION BY device_id ORDER BY timestamp, id)
)
GROUP BY device_id
