"""Streaming queries that incrementally update the dashboard metrics."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltmere.dashboard.views import CHARGER_VIEW
from voltmere.functions.conditions import has_valid_level, is_low_battery
from voltmere.functions.numbers import round_to
from voltmere.operators.aggregates import sum_columns
from voltmere.operators.cleaning import clean_samples
from voltmere.operators.filters import filter_complete
from voltmere.streaming import runtime
from voltmere.streaming.keyed_table import KeyedTable
from voltmere.tasks import run_concurrently


def charger_daily_table(folder: str) -> KeyedTable:
    """Return the output table of :func:`start_charger_daily`."""
    return KeyedTable(folder, ["date", *CHARGER_VIEW.keys])


def start_charger_daily(
    raw: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the daily charger view with exact distinct device counts.

    Each micro-batch is read once and aggregated to one row per group and device. A state table
    tracks the pairs already seen, so each device is counted only once per group.
    """
    target_table = charger_daily_table(folder)
    seen_devices_table = KeyedTable(
        f"{folder}/sightings", [*target_table.keys, "device_id"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        device_totals_df = batch_df.groupBy(*seen_devices_table.keys).agg(
            F.count("*").alias("records"),
            F.sum("battery_level").alias("_level_sum"),
            F.count("battery_level").alias("_levels"),
        )
        device_totals_df.persist()
        try:
            new_devices_df, partial_aggregates = device_totals_df.select(
                *seen_devices_table.keys
            ), [device_totals_df]
            if batch_id:
                seen_devices_df = seen_devices_table.read_before(
                    spark, batch_id, matching=new_devices_df
                )
                new_devices_df = new_devices_df.join(
                    seen_devices_df, seen_devices_table.keys, "left_anti"
                )
                group_keys_df = device_totals_df.select(*target_table.keys).distinct()
                partial_aggregates.append(
                    target_table.read_before(spark, batch_id, matching=group_keys_df)
                )
            partial_aggregates.append(
                new_devices_df.withColumn("unique_devices", F.lit(1))
            )
            run_concurrently(
                spark,
                lambda: seen_devices_table.upsert(new_devices_df, batch_id),
                lambda: target_table.upsert(
                    _merge_charger_totals(partial_aggregates, target_table.keys),
                    batch_id,
                ),
            )
        finally:
            device_totals_df.unpersist()

    samples = filter_complete(clean_samples(raw), target_table.keys)
    writer = samples.select(
        *seen_devices_table.keys, "battery_level"
    ).writeStream.foreachBatch(upsert_batch)
    return runtime.start(raw.sparkSession, writer, folder, every)


def _merge_charger_totals(
    partial_aggregates: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Sum partial aggregates by ``keys`` and recompute the average battery level."""
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        partial_aggregates,
    )
    totals_df = combined_df.groupBy(*keys).agg(
        *sum_columns("records", "unique_devices", "_level_sum", "_levels")
    )
    avg_level = F.try_divide("_level_sum", "_levels")
    return totals_df.withColumn("avg_battery_level", round_to(avg_level, 2))


def sliding_level_table(folder: str) -> KeyedTable:
    """Return the output table of :func:`start_sliding_level`."""
    return KeyedTable(folder, ["window_start", "battery_state"])


def start_sliding_level(
    raw: DataFrame,
    folder: str,
    every: str | None = None,
    length: str = "6 hours",
    slide: str = "1 hour",
) -> StreamingQuery:
    """Maintain the average level and low-battery count per battery state over sliding windows."""
    metrics_df = (
        clean_samples(raw)
        .filter(F.col("battery_state").isNotNull() & has_valid_level())
        .groupBy(F.window("timestamp", length, slide), "battery_state")
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_low_battery()).alias("low_records"),
            F.avg("battery_level").alias("avg_battery_level"),
        )
        .selectExpr("window.start AS window_start", "window.end AS window_end", "*")
        .drop("window")
    )
    return sliding_level_table(folder).follow(metrics_df, every)
