SELECT hour, charger, avg(battery_level) AS avg_battery_level FROM samples GROUP BY ALL
