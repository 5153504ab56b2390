SELECT
    filter_id, charger, battery_state, count(*) AS records,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY filter_id, charger) AS pct
FROM samples JOIN ranges ON date BETWEEN first_day AND last_day
WHERE charger IS NOT NULL AND battery_state IS NOT NULL
GROUP BY filter_id, charger, battery_state
