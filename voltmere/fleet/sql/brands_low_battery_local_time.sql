WITH zoned AS MATERIALIZED (
    SELECT device_id, timestamp, timezone AS zone, lower(trim(country_code, ' ')) AS country
    FROM samples
    WHERE battery_state = 'Discharging' AND charger = 'unplugged' AND battery_level <= 15
      AND timezone IN (SELECT name FROM pg_timezone_names() WHERE contains(name, '/'))
)
SELECT
    country,
    row_number() OVER (PARTITION BY country ORDER BY count(DISTINCT device_id) DESC, brand)::INT
        AS rank,
    brand, count(DISTINCT device_id) AS low_battery_devices
FROM zoned JOIN device_brands USING (device_id)
WHERE country <> '' AND hour(timezone(zone, timezone('UTC', timestamp))) < 18
GROUP BY country, brand
QUALIFY rank <= 3
