SELECT date, health, count(*) AS records FROM samples GROUP BY ALL
