SELECT brand, count(*) AS low_battery_devices
FROM device_brands
WHERE device_id IN (
    SELECT device_id FROM samples
    WHERE (battery_state, charger) = ('Discharging', 'unplugged') AND battery_level <= 15 AND hour < 18
)
GROUP BY brand
ORDER BY low_battery_devices DESC, brand
LIMIT 3
