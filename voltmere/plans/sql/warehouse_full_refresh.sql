SELECT
    unnest(['samples_external', 'samples']) AS object_name, unnest(['external', 'table']) AS kind,
    count(*) AS row_count, 42 AS column_count
FROM samples
UNION ALL
SELECT unnest(['devices_external', 'devices']), unnest(['external', 'table']), count(*), 8
FROM devices
UNION ALL
SELECT 'v_battery_by_charger_daily', 'view', count(DISTINCT (date, charger, battery_state)), 6
FROM samples
WHERE charger IS NOT NULL AND battery_state IS NOT NULL
UNION ALL
SELECT 'v_battery_level_daily', 'view', count(DISTINCT (date, battery_state)), 6
FROM samples
WHERE battery_level IS NOT NULL AND battery_state IS NOT NULL
