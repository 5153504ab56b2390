SELECT
    layout, count(*) AS group_count, min(size) AS smallest_rows, median(size) AS median_rows,
    max(size) AS largest_rows, max(size) / (SELECT count(*) FROM samples) AS largest_share
FROM (
    SELECT 'date' AS layout, count(*) AS size FROM samples GROUP BY date
    UNION ALL SELECT 'month', count(*) FROM samples GROUP BY year, month
    UNION ALL SELECT 'device', count(*) FROM samples GROUP BY device_id
    UNION ALL SELECT 'state', count(*) FROM samples GROUP BY battery_state
    UNION ALL SELECT 'state_charger', count(*) FROM samples GROUP BY battery_state, charger
    UNION ALL SELECT 'date_state_charger', count(*) FROM samples GROUP BY date, battery_state, charger
)
GROUP BY layout
