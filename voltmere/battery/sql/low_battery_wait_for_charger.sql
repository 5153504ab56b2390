WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY timestamp, id) AS place FROM history
),
low AS (FROM numbered WHERE charger = 'unplugged' AND battery_level BETWEEN 0 AND 15),
plugged AS (FROM numbered WHERE charger IN ('ac', 'usb', 'wireless'))
SELECT
    arg_min(low.id, low.place) AS id, low.device_id, min(low.timestamp) AS low_time,
    min(low.battery_level) AS lowest_level, plugged.timestamp AS plugged_time, plugged.charger,
    (epoch_us(plugged_time) - epoch_us(low_time)) / 1e6 AS wait_seconds
FROM low ASOF LEFT JOIN plugged ON low.device_id = plugged.device_id AND low.place < plugged.place
GROUP BY low.device_id, plugged.place, plugged.timestamp, plugged.charger
