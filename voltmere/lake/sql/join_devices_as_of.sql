SELECT facts.id, device_id, timestamp, version, brand, model, os_version
FROM (FROM samples_raw UNION ALL BY NAME FROM sample_updates) facts
ASOF LEFT JOIN (
    SELECT *, if(version = 1, TIMESTAMP '0001-01-01', valid_from) AS since FROM device_versions
) known ON known.id = device_id AND timestamp >= since
WHERE timestamp IS NOT NULL AND device_id IS NOT NULL
