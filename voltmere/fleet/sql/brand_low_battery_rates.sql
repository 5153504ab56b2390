SELECT *, rank() OVER (ORDER BY low_share DESC)::INT AS rank
FROM (
    SELECT
        nfc_normalize(lower(trim(brand, ' '))) AS brand_key,
        count(DISTINCT device_id) AS active_devices,
        count(DISTINCT device_id) FILTER (
            battery_state = 'Discharging' AND charger = 'unplugged'
            AND battery_level <= 15 AND hour < 18
        ) AS low_battery_devices,
        low_battery_devices / active_devices AS low_share
    FROM samples JOIN device_brands USING (device_id)
    WHERE brand_key <> ''
    GROUP BY brand_key
)
