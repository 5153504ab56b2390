SELECT
    * REPLACE (
        if(isnan(battery_level), NULL, battery_level) AS battery_level,
        if(isnan(voltage), NULL, voltage) AS voltage,
        if(isnan(temperature), NULL, temperature) AS temperature,
        if(isnan(cpu_usage), NULL, cpu_usage) AS cpu_usage,
        if(isnan(memory_free), NULL, memory_free) AS memory_free,
        if(isnan(memory_used), NULL, memory_used) AS memory_used
    )
FROM (
    SELECT
        id, device_id, timestamp, timestamp::DATE AS date,
        year(timestamp)::INT AS year, month(timestamp)::INT AS month, hour(timestamp)::INT AS hour,
        * EXCLUDE (id, device_id, timestamp, source_file, delivered_at)
          RENAME (usage AS cpu_usage, memory_user AS memory_used,
                  free AS storage_free, total AS storage_total)
    FROM sample_updates
    WHERE timestamp IS NOT NULL AND device_id IS NOT NULL
)
