SELECT
    charger, (floor(battery_level / 10) * 10)::INT AS level_band, count(*) AS step_count,
    count(DISTINCT device_id) AS devices, sum(hours) AS hours,
    sum(-level_drop) / sum(hours) AS gain_per_hour
FROM steps
WHERE charger IN ('ac', 'usb', 'wireless') AND charger = next_charger
  AND battery_state = 'Charging' AND battery_level < 100
GROUP BY ALL
