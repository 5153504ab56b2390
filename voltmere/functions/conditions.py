"""Predicates on a sample's battery status. String comparisons are case- and space-sensitive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltmere.schema import CHARGERS, POWER_SOURCES, UNPLUGGED

# Low-battery threshold, in percent (inclusive).
LOW_LEVEL = 15
# A charge is expected to last until this hour of the day.
EVENING_HOUR = 18


def has_valid_level(column: str = "battery_level") -> Column:
    """Check whether the level is a valid percentage. Devices also report -1, 101, 255 and NaN."""
    return F.col(column).between(0, 100)


def valid_level() -> Column:
    """Return the battery level if it is a valid percentage, otherwise null."""
    return F.when(has_valid_level(), F.col("battery_level"))


def is_low_battery() -> Column:
    """Check whether the battery level is valid and at most ``LOW_LEVEL``."""
    return F.col("battery_level").between(0, LOW_LEVEL)


def is_low_before(
    max_level: float = LOW_LEVEL, before_hour: int = EVENING_HOUR
) -> Column:
    """Check whether the unvalidated level is at most ``max_level`` before ``before_hour``."""
    return (F.col("battery_level") <= max_level) & (F.col("hour") < before_hour)


def is_unplugged(column: str = "charger") -> Column:
    """Check whether the device reports that no charger is attached."""
    return F.col(column) == UNPLUGGED


def is_plugged() -> Column:
    """Check whether the device reports a known power source."""
    return F.col("charger").isin(*POWER_SOURCES)


def has_known_charger() -> Column:
    """Check whether the charger value is either unplugged or a known power source."""
    return F.col("charger").isin(*CHARGERS)


def is_on_battery() -> Column:
    """Check whether the device is both discharging and unplugged."""
    return (F.col("battery_state") == "Discharging") & is_unplugged()


def is_on_wifi() -> Column:
    """Check whether the device's active network is WiFi."""
    return F.col("network_type") == "WiFi"
