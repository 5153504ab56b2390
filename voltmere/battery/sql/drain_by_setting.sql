SELECT
    setting, setting_value, count(*) AS step_count, sum(hours) AS hours,
    sum(level_drop) / sum(hours) AS drain_per_hour
FROM (
    UNPIVOT (
        SELECT
            hours, level_drop, network_type,
            COLUMNS('screen_on|(bluetooth|location|power_saver|nfc)_enabled')::VARCHAR
        FROM drain_steps
    )
    ON COLUMNS(* EXCLUDE (hours, level_drop)) INTO NAME setting VALUE setting_value
)
GROUP BY ALL
