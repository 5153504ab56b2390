SELECT
    lost.id, lost.device_id, lost.timestamp, anchor.id AS anchor_id,
    CASE WHEN lost.up_time BETWEEN 0 AND anchor.up_time
        THEN anchor.timestamp - to_seconds(anchor.up_time - lost.up_time)
    END AS repaired_timestamp
FROM (FROM history WHERE year < 2000) lost
ASOF LEFT JOIN (FROM history WHERE year BETWEEN 2000 AND 2030 AND up_time >= 0) anchor
    ON lost.device_id = anchor.device_id AND lost.id < anchor.id
