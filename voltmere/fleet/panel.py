"""Active device counts and cohort retention.

Window functions run over a device's active days or weeks rather than its samples, so window
partition sizes are bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltmere.functions.clock import is_plausible_timestamp
from voltmere.operators.aggregates import count_by


def count_return_visits(samples: DataFrame) -> DataFrame:
    """Count ``devices`` and ``records`` by ``date`` and the device's previous active date.

    ``previous_date`` is null on a device's first day. The result's size is bounded by the date
    range alone, yet it supports exact distinct device counts over any range of dates.
    """
    previous_date = F.lag("date").over(Window.partitionBy("device_id").orderBy("date"))
    return (
        count_by(samples, ["device_id", "date"])
        .withColumn("previous_date", previous_date)
        .groupBy("date", "previous_date")
        .agg(F.count("*").alias("devices"), F.sum("records").alias("records"))
    )


def count_rolling_active_devices(
    samples: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count distinct devices per trailing window, and new devices, for each active date.

    A device is counted once per window, on the visit that has no earlier visit in that window.
    """
    gap_days = F.coalesce(F.datediff("date", "previous_date"), F.lit(max(window_days)))
    visits = count_return_visits(samples).select(
        "*",
        gap_days.alias("days_away"),
        F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1))).alias("age"),
    )
    age = F.col("age")

    def sum_devices_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("devices")).otherwise(0))

    active_counts = [
        sum_devices_if((age < days) & (age + F.col("days_away") >= days)).alias(
            f"active_{days}d"
        )
        for days in window_days
    ]
    return (
        visits.groupBy(F.date_add("date", age).alias("date"))
        .agg(
            *active_counts,
            sum_devices_if((age == 0) & F.col("previous_date").isNull()).alias(
                "new_devices"
            ),
            F.min(age).alias("days_since_activity"),
        )
        .filter("days_since_activity = 0")
        .drop("days_since_activity")
    )


def compute_cohort_retention(samples: DataFrame) -> DataFrame:
    """Compute the share of each weekly cohort active in each later week. Weeks start on Monday."""
    device_weeks = samples.filter(is_plausible_timestamp(F.col("timestamp"))).select(
        "device_id", F.trunc("date", "week").alias("week")
    )
    cohorts = (
        device_weeks.distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("device_id")))
        .withColumn("weeks_since", (F.datediff("week", "cohort_week") / 7).cast("int"))
    )
    # Every device is active in its cohort's first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_devices").over(Window.partitionBy("cohort_week"))
    return (
        count_by(cohorts, ["cohort_week", "weeks_since"], "active_devices")
        .withColumn("cohort_devices", cohort_size)
        .withColumn("retention", F.col("active_devices") / F.col("cohort_devices"))
    )
