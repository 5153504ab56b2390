SELECT id, up_time, round(up_time / 360) / 10 AS uptime_hours FROM samples_raw
