SELECT
    country_code, network_type, count(*) AS records,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY country_code) AS pct
FROM samples
GROUP BY country_code, network_type
