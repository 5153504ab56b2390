SELECT *
FROM (FROM devices UNION ALL BY NAME FROM device_updates)
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY
        delivered_at DESC NULLS LAST, created_at DESC NULLS LAST, brand DESC NULLS LAST,
        manufacturer DESC NULLS LAST, model DESC NULLS LAST, os_version DESC NULLS LAST,
        kernel_version DESC NULLS LAST, is_root DESC NULLS LAST
) = 1
