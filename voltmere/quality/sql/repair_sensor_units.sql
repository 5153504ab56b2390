SELECT
    id, device_id, timestamp,
    CASE voltage_repair WHEN 'kept' THEN voltage WHEN 'converted' THEN voltage * 1000 END AS voltage,
    voltage_repair,
    CASE temperature_repair WHEN 'kept' THEN temperature WHEN 'converted' THEN temperature / 10 END
        AS temperature,
    temperature_repair
FROM (
    SELECT
        *,
        CASE
            WHEN isnan(voltage) THEN 'discarded'
            WHEN voltage BETWEEN 2000 AND 6000 THEN 'kept'
            WHEN voltage BETWEEN 2 AND 6 THEN 'converted'
            WHEN voltage IS NOT NULL THEN 'discarded'
        END AS voltage_repair,
        CASE
            WHEN isnan(temperature) THEN 'discarded'
            WHEN temperature BETWEEN -30 AND 90 THEN 'kept'
            WHEN temperature BETWEEN 90 AND 900 THEN 'converted'
            WHEN temperature IS NOT NULL THEN 'discarded'
        END AS temperature_repair
    FROM samples
)
