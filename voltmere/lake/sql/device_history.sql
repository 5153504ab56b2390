SELECT * FROM device_versions
