SELECT
    brand, charger, count(DISTINCT device_id) AS devices, sum(hours) AS plugged_hours,
    sum(if(least(battery_level, next_battery_level) = 100, hours, 0)) AS full_hours,
    full_hours / plugged_hours AS full_share
FROM steps JOIN device_brands USING (device_id)
WHERE charger IN ('ac', 'usb', 'wireless') AND charger = next_charger
GROUP BY brand, charger
