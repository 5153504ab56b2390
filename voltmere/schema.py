"""Schemas and allowed values for the telemetry tables."""

# Column names and types of a device telemetry sample, in storage order.
SAMPLE_TYPES = {
    "id": "bigint",
    "device_id": "bigint",
    "timestamp": "timestamp_ntz",
    "battery_state": "string",
    "charger": "string",
    "battery_level": "double",
    "health": "string",
    "voltage": "double",
    "temperature": "double",
    "usage": "double",
    "memory_active": "bigint",
    "memory_inactive": "bigint",
    "memory_free": "double",
    "memory_user": "double",
    "free": "bigint",
    "total": "bigint",
    "free_system": "bigint",
    "total_system": "bigint",
    "up_time": "bigint",
    "sleep_time": "bigint",
    "network_status": "string",
    "network_type": "string",
    "mobile_network_type": "string",
    "mobile_data_status": "string",
    "mobile_data_activity": "string",
    "wifi_status": "string",
    "wifi_signal_strength": "bigint",
    "wifi_link_speed": "bigint",
    "screen_on": "boolean",
    "screen_brightness": "bigint",
    "roaming_enabled": "boolean",
    "bluetooth_enabled": "boolean",
    "location_enabled": "boolean",
    "power_saver_enabled": "boolean",
    "nfc_enabled": "boolean",
    "developer_mode": "boolean",
    "timezone": "string",
    "country_code": "string",
}
SAMPLE_COLUMNS = tuple(SAMPLE_TYPES)

# Column subset for sample listings: identifiers, timestamp and battery status.
READING_COLUMNS = (
    "id",
    "device_id",
    "timestamp",
    "battery_state",
    "charger",
    "battery_level",
)

# Raw files also record the source export file of each row.
RAW_SAMPLE_SCHEMA = ", ".join(
    f"{name} {data_type}"
    for name, data_type in {**SAMPLE_TYPES, "source_file": "string"}.items()
)

# Maps ambiguous raw column names to their names in the processed zone.
PROCESSED_COLUMN_RENAMES = {
    "usage": "cpu_usage",
    "memory_user": "memory_used",
    "free": "storage_free",
    "total": "storage_total",
}

# A sample with a null in either column can't be used in any analysis.
REQUIRED_KEYS = ("timestamp", "device_id")

# Documented values. Devices also send other values, which are rejected only during validation.
BATTERY_STATES = ("Charging", "Discharging", "Not charging", "Full")
UNPLUGGED = "unplugged"
POWER_SOURCES = ("ac", "usb", "wireless")
CHARGERS = (UNPLUGGED, *POWER_SOURCES)

# Clustering keys for stored tables, matching the filters used by the dashboard and rankings.
SAMPLE_CLUSTER_KEYS = ("battery_state", "charger")
DEVICE_CLUSTER_KEYS = ("brand",)
