SELECT device_id, count(*) AS records
FROM samples
GROUP BY device_id
ORDER BY records DESC, device_id
LIMIT 3
