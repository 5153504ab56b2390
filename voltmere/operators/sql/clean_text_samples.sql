WITH typed AS (
    SELECT
        CASE WHEN regexp_full_match(
            trim(timestamp, ' '), '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?'
        ) THEN TRY_CAST(trim(timestamp, ' ') AS TIMESTAMP) END AS clock,
        device_id, battery_state, charger,
        TRY_CAST(
            regexp_extract(
                COLUMNS('battery_level|cpu_usage|memory_free|memory_used'),
                '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
            ) AS DOUBLE
        ),
        network_type
    FROM samples_text
)
SELECT
    clock AS timestamp, clock::DATE AS date, year(clock)::INT AS year, month(clock)::INT AS month,
    hour(clock)::INT AS hour, * EXCLUDE (clock)
FROM typed
WHERE year(clock) > 0 AND device_id IS NOT NULL
