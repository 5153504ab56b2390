WITH lifetimes AS (
    SELECT
        device_id, min(timestamp::DATE) FILTER (health = 'Dead') AS failed_on,
        (coalesce(failed_on, max(timestamp::DATE)) - min(timestamp::DATE))::INT AS days
    FROM battery_history
    WHERE year(timestamp) BETWEEN 2000 AND 2030
    GROUP BY device_id
), ends AS (
    SELECT
        brand, days, sum(count(*)) OVER (PARTITION BY brand ORDER BY days DESC)::BIGINT AS at_risk,
        count(failed_on) AS failed_devices, count(*) - count(failed_on) AS left_devices
    FROM lifetimes JOIN device_brands USING (device_id)
    GROUP BY brand, days
)
SELECT *, product(1 - failed_devices / at_risk) OVER (PARTITION BY brand ORDER BY days) AS survival
FROM ends
