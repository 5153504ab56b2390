"""Join fact tables to devices, per-key aggregates and date ranges.

The device dimension grows with the data, so it is never given a broadcast hint. Spark broadcasts a
side if its measured size is small enough. Otherwise it shuffles both, with the hot keys salted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmere.operators.filters import filter_date_range, filter_non_empty
from voltmere.operators.skew import join_salted

# Bucket widths in days for date range joins. The last one covers every possible date.
_BUCKET_DAYS = (16, 256, 4096, 2**32)
_OPEN_END_DAY = 2**31


def rename_device_key(devices_df: DataFrame) -> DataFrame:
    """Rename the dimension's ``id`` to ``device_id`` to match the fact table's join key."""
    return devices_df.withColumnRenamed("id", "device_id")


def join_devices(samples_df: DataFrame, devices_df: DataFrame) -> DataFrame:
    """Inner join samples to devices. Unmatched samples are dropped; duplicate device ids fan out."""
    return join_salted(samples_df, rename_device_key(devices_df), ["device_id"])


def device_labels(devices_df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of non-empty ``columns`` for each ``device_id``."""
    labelled_df = filter_non_empty(rename_device_key(devices_df), columns)
    return labelled_df.select("device_id", *columns).distinct()


def device_label(devices_df: DataFrame, column: str) -> DataFrame:
    """Return the minimum non-empty value of ``column`` for each ``device_id`` that has one."""
    labelled_df = filter_non_empty(rename_device_key(devices_df), [column])
    return labelled_df.groupBy("device_id").agg(F.min(column).alias(column))


def join_summary(
    facts_df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join facts to an aggregate grouped by ``join_keys``."""
    return join_salted(facts_df, summary_df, join_keys, "left")


def unpublished_rows(
    incoming_df: DataFrame, published_df: DataFrame, key: str = "source_file"
) -> DataFrame:
    """Return the incoming rows whose ``key`` is not in ``published_df``, using an anti join."""
    return join_salted(
        incoming_df, published_df.select(key).distinct(), [key], "left_anti"
    )


def join_date_ranges(daily_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Join rows to ranges where ``date`` is between ``start_date`` and ``end_date``, inclusive.

    A null bound is unbounded and a reversed range matches nothing. Bucketing replaces a cross join
    with an equi-join: each range maps to one or two buckets of the smallest width that covers it,
    and each date maps to one bucket per width. The overall bounds of the ranges are collected
    eagerly and pushed down to the scan, so dates outside them are never aggregated.
    """
    start_day = F.coalesce(
        F.unix_date("start_date").cast("long"), F.lit(-_OPEN_END_DAY)
    )
    end_day = F.coalesce(F.unix_date("end_date").cast("long"), F.lit(_OPEN_END_DAY))
    widths = F.array(*(F.lit(days).cast("long") for days in _BUCKET_DAYS))
    width, day = F.col("_width"), F.unix_date("date")
    bucketed_ranges_df = (
        ranges_df.filter(start_day <= end_day)
        .withColumn(
            "_width",
            F.array_min(F.filter(widths, lambda days: days >= end_day - start_day)),
        )
        .withColumn(
            "_bucket",
            F.explode(F.sequence(F.floor(start_day / width), F.floor(end_day / width))),
        )
    )
    return (
        _filter_to_overall_range(daily_df, ranges_df.filter(start_day <= end_day))
        .withColumn("_width", F.explode(widths))
        .withColumn("_bucket", F.floor(day / width))
        .join(bucketed_ranges_df, ["_width", "_bucket"])
        .filter(day.between(start_day, end_day))
        .drop("_width", "_bucket")
    )


def _filter_to_overall_range(daily_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Keep rows between the ranges' earliest start and latest end. Either may be unbounded."""
    bounds = (
        F.when(F.count(name) == F.count("*"), agg_func(name))
        for name, agg_func in (("start_date", F.min), ("end_date", F.max))
    )
    return filter_date_range(daily_df, *ranges_df.agg(*bounds).first())
