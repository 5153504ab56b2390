WITH sides AS (
    SELECT *, 1 AS on_left, (id NOT IN (SELECT id FROM sample_updates))::INT AS on_right
    FROM (SELECT DISTINCT * FROM keyed)
    UNION ALL BY NAME
    SELECT *, 0 AS on_left, 1 AS on_right FROM current_samples WHERE delivered_at IS NOT NULL
)
SELECT
    date, sum(lefts)::BIGINT AS left_rows, sum(rights)::BIGINT AS right_rows,
    bool_and(lefts = rights) AS identical
FROM (
    SELECT
        * EXCLUDE (source_file, delivered_at, on_left, on_right),
        sum(on_left) AS lefts, sum(on_right) AS rights
    FROM sides
    GROUP BY ALL
)
GROUP BY date
