WITH cells AS (
    SELECT
        delivered_at,
        unnest(['battery_state', 'charger', 'health', 'network_type', 'country_code']) AS column_name,
        unnest([battery_state, charger, health, network_type, country_code]) AS value
    FROM (FROM samples_raw UNION ALL BY NAME FROM sample_updates)
),
shares AS (
    SELECT *, count(*) / sum(count(*)) OVER (PARTITION BY delivered_at, column_name) AS share
    FROM cells
    GROUP BY delivered_at, column_name, value
),
sides AS (
    SELECT delivered_at, column_name, value, share AS delivered, 0 AS exported
    FROM shares
    WHERE delivered_at IS NOT NULL
    UNION ALL
    SELECT delivery.delivered_at, column_name, value, 0, share
    FROM shares JOIN (SELECT DISTINCT delivered_at, column_name FROM cells) delivery USING (column_name)
    WHERE shares.delivered_at IS NULL AND delivery.delivered_at IS NOT NULL
)
SELECT
    delivered_at, column_name, sum(abs(delivered - exported)) / 2 AS distance,
    count(*) FILTER (exported = 0) AS new_values, count(*) FILTER (delivered = 0) AS lost_values
FROM (
    SELECT delivered_at, column_name, value, sum(delivered) AS delivered, sum(exported) AS exported
    FROM sides
    GROUP BY ALL
)
GROUP BY ALL
