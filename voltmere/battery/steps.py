"""Drain, charging and state transitions over steps (pairs of consecutive samples of a device)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmere.functions.clock import SECONDS_PER_HOUR, seconds_between
from voltmere.functions.conditions import has_valid_level, is_plugged, is_unplugged
from voltmere.operators.aggregates import share_within, sum_columns
from voltmere.operators.filters import filter_complete
from voltmere.operators.history import Histories
from voltmere.operators.joins import device_labels

# Longer gaps between samples are treated as missing data, since nothing can be inferred about them.
MAX_GAP_SECONDS = 3600

DRAIN_SETTINGS = (
    "screen_on",
    "bluetooth_enabled",
    "location_enabled",
    "power_saver_enabled",
    "nfc_enabled",
    "network_type",
)


def neighbours(
    samples: DataFrame, lead_cols: Sequence[str] = (), first: Sequence[str] = ()
) -> DataFrame:
    """Return distinct samples with the ``seconds`` to the device's next sample (null for the last).

    Only the keys and requested columns are shuffled. Columns in ``first`` come from the current
    sample only; those in ``lead_cols`` also get the next sample's value as ``next_<column>``.
    """
    projected_df = samples.select("device_id", "timestamp", "id", *lead_cols, *first)
    paired_df = Histories.of(projected_df).with_next("timestamp", *lead_cols).rows
    gap = seconds_between(F.col("timestamp"), F.col("next_timestamp"))
    return paired_df.withColumn("seconds", gap)


def compute_level_steps(samples: DataFrame, first: Sequence[str] = ()) -> DataFrame:
    """Compute ``hours`` and ``level_drop`` for consecutive samples with valid levels and gaps."""
    seconds = F.col("seconds")
    return (
        neighbours(samples, ["battery_level", "charger"], first)
        .filter((seconds > 0) & (seconds <= MAX_GAP_SECONDS))
        .filter(has_valid_level() & has_valid_level("next_battery_level"))
        .withColumn("hours", seconds / SECONDS_PER_HOUR)
        .withColumn("level_drop", F.col("battery_level") - F.col("next_battery_level"))
    )


def drain_steps(samples: DataFrame, first: Sequence[str] = ()) -> DataFrame:
    """Return the steps that start and end unplugged."""
    return compute_level_steps(samples, first).filter(
        is_unplugged() & is_unplugged("next_charger")
    )


def step_aggregates() -> list[Column]:
    """Return additive aggregates over steps: count, total hours and total level drop."""
    return [F.count("*").alias("step_count"), *sum_columns("hours", "level_drop")]


def compute_drain_by_setting(
    samples: DataFrame, settings: Sequence[str] = DRAIN_SETTINGS
) -> DataFrame:
    """Compute battery drain in percentage points per hour for each value of each setting."""
    totals_df = (
        drain_steps(samples, settings).groupBy(*settings).agg(*step_aggregates())
    )
    return (
        totals_df.withColumns({name: F.col(name).cast("string") for name in settings})
        .unpivot(
            ["step_count", "hours", "level_drop"],
            list(settings),
            "setting",
            "setting_value",
        )
        .filter(F.col("setting_value").isNotNull())
        .groupBy("setting", "setting_value")
        .agg(
            *sum_columns("step_count", "hours"),
            _drop_per_hour().alias("drain_per_hour"),
        )
    )


def compute_drain_by_model(samples: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute drain in percentage points per hour and estimated battery life by brand and model."""
    drain_rate = F.col("drain_per_hour")
    return (
        drain_steps(samples)
        .groupBy("device_id")
        .agg(*step_aggregates())
        .join(device_labels(devices, "brand", "model"), "device_id")
        .groupBy("brand", "model")
        .agg(
            F.count("*").alias("devices"),
            *sum_columns("step_count", "hours"),
            _drop_per_hour().alias("drain_per_hour"),
        )
        .withColumn("full_battery_hours", F.when(drain_rate > 0, 100 / drain_rate))
    )


def compute_charge_speed_curve(samples: DataFrame, bin_width: int = 10) -> DataFrame:
    """Compute percentage points gained per hour by charger type and starting battery level bin."""
    level = F.col("battery_level")
    is_charging = (F.col("battery_state") == "Charging") & (level < 100)
    level_bin = (F.floor(level / bin_width) * bin_width).cast("int")
    return (
        compute_level_steps(samples, ["battery_state"])
        .filter(
            is_charging & is_plugged() & (F.col("charger") == F.col("next_charger"))
        )
        .groupBy("charger", level_bin.alias("level_band"))
        .agg(
            F.count("*").alias("step_count"),
            F.count_distinct("device_id").alias("devices"),
            *sum_columns("hours"),
            (0 - _drop_per_hour()).alias("gain_per_hour"),
        )
    )


def compute_state_transitions(samples: DataFrame) -> DataFrame:
    """Compute the count, probability and mean time gap of each battery state transition."""
    transitions = filter_complete(
        neighbours(samples, ["battery_state"]).filter(
            F.col("seconds") <= MAX_GAP_SECONDS
        ),
        ["battery_state", "next_battery_state"],
    )
    counts = transitions.groupBy(
        F.col("battery_state").alias("from_state"),
        F.col("next_battery_state").alias("to_state"),
    ).agg(F.count("*").alias("transitions"), F.avg("seconds").alias("avg_gap_seconds"))
    return share_within(
        counts, ["from_state"], "transitions", "probability", whole=1.0
    ).select("from_state", "to_state", "transitions", "probability", "avg_gap_seconds")


def _drop_per_hour() -> Column:
    return F.sum("level_drop") / F.sum("hours")
