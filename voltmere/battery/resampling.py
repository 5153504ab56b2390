"""Resample and time-weight irregular samples to avoid bias towards devices that report often."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmere.battery.steps import MAX_GAP_SECONDS, neighbours
from voltmere.functions.clock import (
    SECONDS_PER_HOUR,
    seconds_to_interval,
    event_date,
    seconds_between,
    start_of_day,
    start_of_hour,
)
from voltmere.functions.conditions import has_valid_level

MAX_AGE_HOURS = 6


def compute_time_weighted_daily_level(samples: DataFrame) -> DataFrame:
    """Compute the mean battery level per day and state, weighted by each reading's duration.

    A reading is valid until the device's next sample, capped at one hour. Intervals that cross
    midnight are split between the two days.
    """
    start = F.col("timestamp")
    end = F.least("next_timestamp", start + seconds_to_interval(MAX_GAP_SECONDS))
    split_time = F.greatest(start, start_of_day(end))
    intervals = F.array(
        *(
            F.struct(
                event_date(since).alias("date"),
                seconds_between(since, until).alias("held"),
            )
            for since, until in ((start, split_time), (split_time, end))
        )
    )
    duration = F.col("held")
    return (
        neighbours(samples, first=["battery_state", "battery_level"])
        .filter(
            (F.col("seconds") > 0)
            & F.col("battery_state").isNotNull()
            & has_valid_level()
        )
        .select("device_id", "battery_state", "battery_level", F.inline(intervals))
        .filter(duration > 0)
        .groupBy("date", "battery_state")
        .agg(
            (F.sum(duration) / SECONDS_PER_HOUR).alias("hours"),
            (F.sum(duration * F.col("battery_level")) / F.sum(duration)).alias(
                "weighted_level"
            ),
            F.count_distinct("device_id").alias("unique_devices"),
        )
    )


def resample_hourly(
    samples: DataFrame, max_age_hours: int = MAX_AGE_HOURS
) -> DataFrame:
    """Resample each device hourly, forward-filling valid readings under ``max_age_hours`` old."""
    sample_time = F.col("timestamp")
    hour_start = F.col("hour_start")
    value_cols = ["battery_level", "battery_state", "charger"]
    expires_at = F.least(
        "next_timestamp",
        sample_time + seconds_to_interval(max_age_hours * SECONDS_PER_HOUR),
    )
    first_hour = start_of_hour(sample_time)
    hours_spanned = F.floor(seconds_between(first_hour, expires_at) / SECONDS_PER_HOUR)
    return (
        neighbours(samples.filter(has_valid_level()), first=value_cols)
        .withColumn("hours", F.explode(F.sequence(F.lit(0), hours_spanned)))
        .withColumn(
            "hour_start",
            first_hour + seconds_to_interval(F.col("hours") * SECONDS_PER_HOUR),
        )
        .filter((sample_time <= hour_start) & (hour_start < expires_at))
        .select(
            "device_id",
            "hour_start",
            F.col("id").alias("sample_id"),
            *value_cols,
            seconds_between(sample_time, hour_start).alias("age_seconds"),
        )
    )
