"""Non-additive date range metrics that can't be rolled up from the daily views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmere.fleet.panel import count_return_visits
from voltmere.functions.conditions import has_valid_level
from voltmere.operators.aggregates import count_by
from voltmere.operators.joins import join_date_ranges
from voltmere.operators.ordering import exact_median, with_cumulative_counts

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def compute_range_totals(samples: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute exact record, device and day counts and the mean and median level per date filter.

    Samples are pre-aggregated by day before the range join, so the cost of processing them doesn't
    grow with the number of filters. Each device is counted on its first active day in the range,
    where its previous active date is null or before the range starts.
    """
    previous_date = F.col("previous_date")
    is_first_in_range = previous_date.isNull() | (previous_date < F.col("start_date"))
    counts = (
        join_date_ranges(count_return_visits(samples), filters)
        .groupBy("filter_id")
        .agg(
            F.sum("records").alias("records"),
            F.sum(F.when(is_first_in_range, F.col("devices"))).alias("unique_devices"),
            F.count_distinct("date").alias("days"),
        )
    )
    return (
        filters.select("filter_id")
        .join(counts, "filter_id", "left")
        .fillna(0)
        .join(_compute_range_level_stats(samples, filters), "filter_id", "left")
    )


def build_daily_device_sketches(samples: DataFrame) -> DataFrame:
    """Compute the record count and a mergeable HLL sketch of devices per date and battery state."""
    return (
        samples.filter(F.col("battery_state").isNotNull())
        .groupBy("date", "battery_state")
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg("device_id", SKETCH_PRECISION).alias("device_sketch"),
        )
    )


def estimate_range_totals(sketches: DataFrame, filters: DataFrame) -> DataFrame:
    """Merge sketches into exact record and approximate device counts per date filter and state."""
    return (
        join_date_ranges(sketches, filters)
        .groupBy("filter_id", "battery_state")
        .agg(
            F.sum("records").alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("device_sketch")).alias(
                "approx_devices"
            ),
        )
    )


def _compute_range_level_stats(samples: DataFrame, filters: DataFrame) -> DataFrame:
    level = F.col("battery_level")
    daily_counts = count_by(
        samples.filter(has_valid_level()), ["date", "battery_level"]
    )
    histogram = (
        join_date_ranges(daily_counts, filters)
        .groupBy("filter_id", "battery_level")
        .agg(F.sum("records").alias("records"))
    )
    return (
        with_cumulative_counts(
            histogram, ["filter_id"], level, block=F.floor(level * 100)
        )
        .groupBy("filter_id")
        .agg(
            (F.sum(level * F.col("records")) / F.sum("records")).alias(
                "avg_battery_level"
            ),
            exact_median("battery_level").alias("median_battery_level"),
        )
    )
