WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id
    FROM keyed
    WHERE charger IN ('unplugged', 'ac', 'usb', 'wireless')
),
readings AS (
    SELECT
        row_id, charger,
        unnest(['battery_level', 'memory_user', 'screen_brightness', 'temperature', 'usage', 'voltage'])
            AS measure,
        unnest([battery_level, memory_user, screen_brightness, temperature, usage, voltage]) AS value
    FROM numbered
),
pairs AS (
    SELECT
        a.charger, a.measure AS measure_a, b.measure AS measure_b, a.value AS x, b.value AS y,
        NOT isnan(a.value) AND NOT isnan(b.value) AS usable
    FROM readings a JOIN readings b ON a.row_id = b.row_id AND a.measure < b.measure
)
SELECT
    charger, measure_a, measure_b, count(*) FILTER (usable) AS pair_rows,
    CASE WHEN count(DISTINCT x) FILTER (usable) > 1 AND count(DISTINCT y) FILTER (usable) > 1
        THEN corr(x, y) FILTER (usable)
    END AS correlation
FROM pairs
GROUP BY ALL
