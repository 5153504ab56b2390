"""Expressions that normalize sensor readings to standard units."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltmere.functions.numbers import null_outside_range


def voltage_millivolts() -> Column:
    """Return battery voltage in mV, or null if out of range. Some devices report volts."""
    voltage = F.col("voltage")
    return F.coalesce(
        null_outside_range(voltage, 2000, 6000),
        null_outside_range(voltage, 2, 6) * 1000,
    )


def temperature_celsius() -> Column:
    """Return battery temperature in Celsius, or null if out of range. Some devices report tenths."""
    temperature = F.col("temperature")
    return F.coalesce(
        null_outside_range(temperature, -30, 90),
        null_outside_range(temperature, 90, 900) / 10,
    )
