SELECT country_code, network_type, count(DISTINCT device_id) AS unique_devices
FROM samples
GROUP BY ALL
