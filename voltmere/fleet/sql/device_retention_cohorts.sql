WITH weeks AS (
    SELECT
        device_id, date_trunc('week', date)::DATE AS week,
        min(date_trunc('week', date)::DATE) OVER (PARTITION BY device_id) AS cohort_week
    FROM samples
    WHERE year BETWEEN 2000 AND 2030
)
SELECT
    cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since,
    count(DISTINCT device_id) AS active_devices, cohort_devices,
    active_devices / cohort_devices AS retention
FROM weeks
JOIN (SELECT cohort_week, count(DISTINCT device_id) AS cohort_devices FROM weeks GROUP BY ALL)
    USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_devices
