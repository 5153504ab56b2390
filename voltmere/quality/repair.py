"""Sample repairs: deduplication, clock reset correction and sensor unit normalization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmere.functions.clock import (
    FIRST_PLAUSIBLE_YEAR,
    timestamp_ntz_literal,
    seconds_to_interval,
    is_plausible_timestamp,
)
from voltmere.functions.sensors import temperature_celsius, voltage_millivolts
from voltmere.operators.aggregates import count_by
from voltmere.operators.history import Histories


def dedupe_readings(raw: DataFrame) -> DataFrame:
    """Deduplicate to one full row per reading, adding ``copies`` and ``distinct_ids`` counts.

    Rows are duplicates if they differ only in ``id`` and ``source_file``, as when the server stores
    a resent sample under a new id. The row with the lowest id is kept. Exact duplicates are merged
    first, then resent ones. Both steps aggregate map-side before the shuffle, so heavily duplicated
    readings don't cause skew.
    """
    dedupe_keys = [name for name in raw.columns if name not in ("id", "source_file")]
    return (
        count_by(raw, raw.columns, "copies")
        .groupBy(*dedupe_keys)
        .agg(
            F.min("id").alias("id"),
            F.min_by("source_file", "id").alias("source_file"),
            F.sum("copies").alias("copies"),
            F.count("*").alias("distinct_ids"),
        )
        .select(*raw.columns, "copies", "distinct_ids")
    )


def repair_reset_clocks(samples: DataFrame) -> DataFrame:
    """Return samples whose clock reset after a reboot, with a repaired timestamp where possible.

    The anchor is the device's next sample, in arrival order, with a plausible timestamp and a valid
    uptime. If the device didn't reboot in between, the repaired timestamp is the anchor's timestamp
    minus the difference in uptime.
    """
    timestamp = F.col("timestamp")
    uptime = F.col("up_time")
    was_reset = timestamp < timestamp_ntz_literal(f"{FIRST_PLAUSIBLE_YEAR}-01-01")
    is_valid_anchor = is_plausible_timestamp(timestamp) & (uptime >= 0)
    candidates = samples.filter(was_reset | is_valid_anchor).select(
        "id", "device_id", timestamp, uptime
    )
    with_anchor = Histories.of(candidates, order=["id"]).with_first_after(
        anchor=F.when(is_valid_anchor, F.struct("id", "timestamp", "up_time"))
    )
    elapsed_seconds = F.when(uptime >= 0, F.col("anchor.up_time") - uptime)
    # Use try_* arithmetic because a corrupt uptime counter can overflow the timestamp range.
    repaired_timestamp = F.try_subtract(
        "anchor.timestamp", F.try_multiply(seconds_to_interval(1), elapsed_seconds)
    )
    return (
        with_anchor.rows.filter(was_reset)
        .select(
            "id",
            "device_id",
            "timestamp",
            F.col("anchor.id").alias("anchor_id"),
            F.when(elapsed_seconds >= 0, repaired_timestamp).alias(
                "repaired_timestamp"
            ),
        )
        .distinct()
    )


def repair_sensor_units(samples: DataFrame) -> DataFrame:
    """Normalize ``voltage`` to millivolts and ``temperature`` to Celsius, without a shuffle.

    ``<sensor>_repair`` records whether a reading was ``kept``, ``converted`` from another unit or
    ``discarded`` as out of range. It is null if there was no reading.
    """
    column_exprs = {}
    for name, repaired in {
        "voltage": voltage_millivolts(),
        "temperature": temperature_celsius(),
    }.items():
        column_exprs[name] = repaired
        column_exprs[f"{name}_repair"] = (
            F.when(repaired == F.col(name), "kept")
            .when(repaired.isNotNull(), "converted")
            .when(F.col(name).isNotNull(), "discarded")
        )
    return samples.withColumns(column_exprs)
