SELECT
    os_version, health, count(*) AS records, count(DISTINCT device_id) AS unique_devices,
    max(date) AS last_date
FROM samples JOIN devices ON devices.id = device_id
GROUP BY ALL
