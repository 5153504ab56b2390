WITH visits AS (
    SELECT device_id, date AS visited, min(date) OVER (PARTITION BY device_id) AS joined
    FROM (SELECT DISTINCT device_id, date FROM samples)
)
SELECT
    date,
    count(DISTINCT device_id) FILTER (visited = date) AS active_1d,
    count(DISTINCT device_id) FILTER (visited > date - 7) AS active_7d,
    count(DISTINCT device_id) AS active_28d,
    count(DISTINCT device_id) FILTER (joined = date) AS new_devices
FROM (SELECT DISTINCT date FROM samples) JOIN visits ON visited BETWEEN date - 27 AND date
GROUP BY date
