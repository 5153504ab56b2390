"""Streaming sessionization of samples by device.

Spark's session windows only emit a session once the watermark has closed it, but here arbitrarily
late samples can extend a session or merge two. The stored sessions therefore act as the state, and
each micro-batch is merged into the sessions of the devices it contains.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltmere.battery.steps import MAX_GAP_SECONDS
from voltmere.functions.clock import (
    MICROS_PER_SECOND,
    seconds_to_interval,
    epoch_micros,
)
from voltmere.functions.conditions import valid_level
from voltmere.operators.cleaning import clean_samples
from voltmere.streaming import runtime
from voltmere.streaming.keyed_table import TOMBSTONE_COLUMN, KeyedTable


def session_table(folder: str) -> KeyedTable:
    """Return the table maintained by :func:`start_sessions`."""
    return KeyedTable(folder, ["device_id", "start_time"])


def start_sessions(
    raw: DataFrame,
    folder: str,
    every: str | None = None,
    max_gap_seconds: int = MAX_GAP_SECONDS,
) -> StreamingQuery:
    """Start a query that maintains each device's sessions, including open ones.

    Consecutive samples at most ``max_gap_seconds`` apart belong to the same session.
    """
    table = session_table(folder)

    def merge_batch(samples: DataFrame, batch_id: int) -> None:
        spans = _aggregate_spans(samples, max_gap_seconds).withColumn(
            "is_stored", F.lit(False)
        )
        device_ids = samples.select("device_id").distinct()
        stored_sessions = table.read_before(
            samples.sparkSession, batch_id, matching=device_ids
        )
        if stored_sessions is not None:
            spans = spans.unionByName(
                stored_sessions.withColumn("is_stored", F.lit(True))
            )
        table.upsert(_compute_session_changes(spans, max_gap_seconds), batch_id)

    readings = clean_samples(raw).select("device_id", "timestamp", "battery_level")
    writer = readings.writeStream.foreachBatch(merge_batch)
    return runtime.start(raw.sparkSession, writer, folder, every)


def _aggregate_spans(samples: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Pre-aggregate each device's samples into time buckets of ``max_gap_seconds``.

    Samples in one bucket always share a session, so even a high-volume device can be reduced to
    one row per bucket.
    """
    event_micros = epoch_micros(F.col("timestamp"))
    bucket_start = event_micros - F.pmod(
        event_micros, max_gap_seconds * MICROS_PER_SECOND
    )
    spans = samples.groupBy("device_id", bucket_start.alias("period")).agg(
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        F.count("*").alias("records"),
        F.min(valid_level()).alias("min_level"),
        F.max(valid_level()).alias("max_level"),
    )
    return spans.drop("period")


def _compute_session_changes(spans: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Return new and updated sessions, plus tombstones for stored sessions merged into them."""
    device_window = Window.partitionBy("device_id").orderBy(
        "start_time", F.desc("is_stored")
    )
    prev_end = F.max("end_time").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_start = F.coalesce(
        F.col("start_time") - prev_end > seconds_to_interval(max_gap_seconds),
        F.lit(True),
    )
    session_window = Window.partitionBy("device_id", "session")
    return (
        spans.withColumn("opens", is_start)
        .withColumn("session", F.count_if("opens").over(device_window))
        .select(
            "device_id",
            "start_time",
            F.max("end_time").over(session_window).alias("end_time"),
            F.sum("records").over(session_window).alias("records"),
            F.min("min_level").over(session_window).alias("min_level"),
            F.max("max_level").over(session_window).alias("max_level"),
            (~F.col("opens")).alias(TOMBSTONE_COLUMN),
            F.when(F.col("opens"), ~F.bool_and("is_stored").over(session_window))
            .otherwise(F.col("is_stored"))
            .alias("changed"),
        )
        .filter("changed")
        .drop("changed")
    )
