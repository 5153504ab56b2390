"""Queries that apply the column expressions to a data directory, returning inputs and results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmere.functions import clock, numbers
from voltmere.sources.tables import read_raw_samples, read_table


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date, year, month and hour of each raw sample."""
    event_time = F.col("timestamp")
    date_parts = {
        "date": clock.event_date(event_time),
        **clock.calendar_parts(event_time),
    }
    return (
        read_raw_samples(spark, data_dir)
        .select("id", event_time)
        .withColumns(date_parts)
    )


def cast_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timestamp string with its parsed value, which is null if parsing fails."""
    raw_timestamp = F.col("timestamp")
    return read_table(spark, data_dir, "samples_text").select(
        "id",
        raw_timestamp.alias("written"),
        clock.cast_timestamp(raw_timestamp).alias("timestamp"),
    )


def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw sample's uptime in seconds, and in hours rounded to one decimal place."""
    hours = numbers.convert_units(F.col("up_time"), clock.SECONDS_PER_HOUR)
    return read_raw_samples(spark, data_dir).select(
        "id", "up_time", numbers.round_to(hours, 1).alias("uptime_hours")
    )
