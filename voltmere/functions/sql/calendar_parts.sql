SELECT
    id, timestamp, timestamp::DATE AS date,
    year(timestamp)::INT AS year, month(timestamp)::INT AS month, hour(timestamp)::INT AS hour
FROM samples_raw
