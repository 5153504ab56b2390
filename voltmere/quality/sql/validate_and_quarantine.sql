SELECT
    id, device_id, timestamp, source_file,
    concat_ws(
        ',',
        if(timestamp IS NULL, 'missing_timestamp', NULL),
        if(device_id IS NULL, 'missing_device_id', NULL),
        if(device_id IS NOT NULL AND known IS NULL, 'unknown_device', NULL),
        if(year(timestamp) NOT BETWEEN 2000 AND 2030, 'bad_clock', NULL),
        if(battery_state NOT IN ('Charging', 'Discharging', 'Not charging', 'Full'), 'bad_state', NULL),
        if(charger NOT IN ('unplugged', 'ac', 'usb', 'wireless'), 'bad_charger', NULL),
        if(isnan(battery_level) OR battery_level NOT BETWEEN 0 AND 100, 'bad_level', NULL),
        if(isnan(usage) OR usage NOT BETWEEN 0 AND 100, 'bad_cpu', NULL)
    ) AS reasons
FROM samples_raw LEFT JOIN (SELECT DISTINCT id AS known FROM devices) ON known = device_id
WHERE reasons <> ''
