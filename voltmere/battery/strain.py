"""Metrics for the two main causes of battery stress: deep discharge and time at full charge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmere.battery.steps import compute_level_steps, neighbours
from voltmere.functions.clock import is_plausible_timestamp
from voltmere.functions.conditions import is_plugged, is_unplugged
from voltmere.operators.aggregates import sum_columns
from voltmere.operators.joins import device_labels

# A restart after a reading at or below this percentage is treated as a flat-battery shutdown.
EMPTY_LEVEL = 5


def find_flat_battery_shutdowns(
    samples: DataFrame, empty_level: float = EMPTY_LEVEL
) -> DataFrame:
    """Find unplugged, near-empty samples where the device's next sample indicates a restart.

    A restart is detected when uptime decreases or is shorter than the time between the samples.
    ``off_seconds`` is the time from the near-empty sample to the restart, derived from the next
    sample's uptime. Samples with an implausible timestamp or no uptime are ignored.
    """
    uptime = F.col("up_time")
    next_uptime = F.col("next_up_time")
    valid_samples = samples.filter(
        is_plausible_timestamp(F.col("timestamp")) & (uptime >= 0)
    )
    was_empty = is_unplugged() & F.col("battery_level").between(0, empty_level)
    has_restarted = (next_uptime < uptime) | (next_uptime < F.col("seconds"))
    return (
        neighbours(valid_samples, ["up_time", "charger"], ["battery_level"])
        .filter(was_empty & has_restarted)
        .select(
            "id",
            "device_id",
            F.col("timestamp").alias("last_seen"),
            "battery_level",
            F.col("next_timestamp").alias("next_seen"),
            "next_charger",
            F.greatest(F.col("seconds") - next_uptime, F.lit(0.0)).alias("off_seconds"),
        )
    )


def compute_time_at_full_charge(samples: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute plugged-in hours and the share of them spent at 100%, per brand and charger."""
    stays_full = (F.col("battery_level") == 100) & (F.col("next_battery_level") == 100)
    return (
        compute_level_steps(samples)
        .filter(is_plugged() & (F.col("charger") == F.col("next_charger")))
        .groupBy("device_id", "charger")
        .agg(
            F.sum("hours").alias("plugged_hours"),
            F.sum(F.when(stays_full, F.col("hours")).otherwise(0.0)).alias(
                "full_hours"
            ),
        )
        .join(device_labels(devices, "brand"), "device_id")
        .groupBy("brand", "charger")
        .agg(F.count("*").alias("devices"), *sum_columns("plugged_hours", "full_hours"))
        .withColumn("full_share", F.col("full_hours") / F.col("plugged_hours"))
    )
