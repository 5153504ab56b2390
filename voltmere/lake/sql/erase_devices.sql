WITH marked AS (
    SELECT *, device_id IN (
        SELECT device_id FROM device_withdrawals
        WHERE device_id IS NOT NULL AND (requested_at::DATE <= DATE '2024-03-31') IS NOT FALSE
    ) AS withdrawn
    FROM keyed
)
SELECT
    id, device_id, timestamp, date, battery_state, charger, battery_level,
    date IN (SELECT date FROM marked WHERE withdrawn) AS day_rewritten
FROM marked
WHERE NOT withdrawn
