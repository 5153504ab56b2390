WITH
-- Raw samples that have both required keys, repeats included.
keyed AS (
    SELECT *, timestamp::DATE AS date
    FROM samples_raw
    WHERE timestamp IS NOT NULL AND device_id IS NOT NULL
),
-- The processed fact table.
samples AS (
    SELECT
        id, device_id, timestamp, date,
        year(timestamp)::INT AS year, month(timestamp)::INT AS month, hour(timestamp)::INT AS hour,
        * EXCLUDE (id, device_id, timestamp, date, source_file)
          RENAME (usage AS cpu_usage, memory_user AS memory_used,
                  free AS storage_free, total AS storage_total)
    FROM keyed
),
-- Each distinct sample beside the next one of its device.
history AS (
    SELECT
        *,
        lead(timestamp) OVER device AS next_timestamp,
        lead(battery_level) OVER device AS next_battery_level,
        lead(battery_state) OVER device AS next_battery_state,
        lead(charger) OVER device AS next_charger,
        (epoch_us(lead(timestamp) OVER device) - epoch_us(timestamp)) / 1e6 AS seconds
    FROM (SELECT DISTINCT * FROM samples)
    WINDOW device AS (PARTITION BY device_id ORDER BY timestamp, id)
),
-- Neighbouring samples that are close enough to measure a change of level.
steps AS (
    SELECT *, seconds / 3600 AS hours, battery_level - next_battery_level AS level_drop
    FROM history
    WHERE seconds > 0 AND seconds <= 3600
      AND battery_level BETWEEN 0 AND 100 AND next_battery_level BETWEEN 0 AND 100
),
drain_steps AS (
    SELECT * FROM steps WHERE charger = 'unplugged' AND next_charger = 'unplugged'
),
device_brands AS (
    SELECT DISTINCT id AS device_id, brand FROM devices WHERE brand <> ''
),
-- The latest version of each sample, if that has both required keys.
current_samples AS (
    SELECT *, timestamp::DATE AS date
    FROM (FROM samples_raw UNION ALL BY NAME FROM sample_updates)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivered_at DESC NULLS LAST) = 1
        AND timestamp IS NOT NULL AND device_id IS NOT NULL
),
-- Each device's record in each delivery that changed it.
device_versions AS (
    SELECT
        * EXCLUDE (delivered_at), row_number() OVER device::INT AS version,
        delivered_at AS valid_from, lead(delivered_at) OVER device AS valid_to
    FROM (
        FROM (
            FROM (FROM devices UNION ALL BY NAME FROM device_updates)
            QUALIFY row_number() OVER (
                PARTITION BY id, delivered_at
                ORDER BY
                    created_at DESC, brand DESC, manufacturer DESC, model DESC, os_version DESC,
                    kernel_version DESC, is_root DESC
            ) = 1
        )
        QUALIFY (brand, manufacturer, model, os_version, kernel_version, is_root, created_at)
            IS DISTINCT FROM
            lag((brand, manufacturer, model, os_version, kernel_version, is_root, created_at))
                OVER (PARTITION BY id ORDER BY delivered_at NULLS FIRST)
    )
    WINDOW device AS (PARTITION BY id ORDER BY delivered_at NULLS FIRST)
),
-- Dashboard date ranges with their open ends filled in.
ranges AS (
    SELECT
        filter_id,
        coalesce(start_date, '-infinity'::DATE) AS first_day,
        coalesce(end_date, 'infinity'::DATE) AS last_day
    FROM dashboard_filters
),
-- The columns of the input tables, with Spark's names for their types.
declared_columns AS (
    SELECT
        table_name, column_name, ordinal_position::INT AS position,
        CASE data_type
            WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type)
        END AS data_type
    FROM information_schema.columns
    WHERE table_name IN ('samples_raw', 'devices', 'sample_updates', 'device_updates', 'samples_text')
),
-- Every value of the two raw tables that isn't missing, as text and, if it is one, as a number.
raw_cells AS (
    SELECT
        table_name, column_name, data_type, row_id,
        CASE data_type
            WHEN 'timestamp_ntz' THEN strftime(TRY_CAST(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f')
            WHEN 'double' THEN (TRY_CAST(text AS DOUBLE) + 0)::VARCHAR
            ELSE text
        END AS cell,
        CASE WHEN data_type IN ('bigint', 'double') THEN TRY_CAST(text AS DOUBLE) END AS number
    FROM (
        UNPIVOT (
            SELECT 'samples_raw' AS table_name, id AS row_id, COLUMNS(*)::VARCHAR FROM samples_raw
            UNION ALL BY NAME
            SELECT 'devices' AS table_name, id AS row_id, COLUMNS(*)::VARCHAR FROM devices
        )
        ON COLUMNS(* EXCLUDE (table_name, row_id)) INTO NAME column_name VALUE text
    )
    JOIN declared_columns USING (table_name, column_name)
    WHERE isnan(number) IS NOT TRUE
),
ranked_values AS (
    SELECT
        table_name, column_name, count(*) AS occurrences,
        if(data_type = 'double', NULL, cell) AS text_value,
        if(data_type = 'double', number, NULL) AS number_value,
        count(*) OVER one_column AS distinct_values,
        row_number() OVER (one_column ORDER BY count(*) DESC, number, cell)::INT AS rank
    FROM raw_cells
    GROUP BY table_name, column_name, data_type, cell, number
    WINDOW one_column AS (PARTITION BY table_name, column_name)
)
