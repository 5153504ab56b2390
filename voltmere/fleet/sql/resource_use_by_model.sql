SELECT
    brand, model, records, unique_devices,
    cpu[(len(cpu) + 1) // 2] AS cpu_median, cpu[(95 * len(cpu) + 99) // 100] AS cpu_p95,
    avg_memory_used, avg_memory_free, avg_storage_free_share, wifi_share
FROM (
    SELECT
        brand, model, count(*) AS records, count(DISTINCT device_id) AS unique_devices,
        list_sort(list(cpu_usage) FILTER (cpu_usage BETWEEN 0 AND 100)) AS cpu,
        avg(memory_used) FILTER (NOT isnan(memory_used)) AS avg_memory_used,
        avg(memory_free) FILTER (NOT isnan(memory_free)) AS avg_memory_free,
        avg(storage_free / nullif(storage_total, 0))
            FILTER (storage_free BETWEEN 0 AND storage_total) AS avg_storage_free_share,
        count(*) FILTER (network_type = 'WiFi') / count(*) AS wifi_share
    FROM samples
    JOIN (SELECT DISTINCT id AS device_id, brand, model FROM devices) USING (device_id)
    WHERE brand <> '' AND model <> ''
    GROUP BY ALL
)
