SELECT
    date, battery_state, charger, count(*) AS records, count(DISTINCT id) AS distinct_ids,
    min(timestamp) AS first_time, max(timestamp) AS last_time
FROM samples
GROUP BY ALL
