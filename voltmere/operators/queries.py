"""Queries that run individual operators on a data folder, to inspect each step in isolation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from voltmere.dashboard.views import CHARGER_VIEW
from voltmere.lake.retention import sample_object_name
from voltmere.operators import aggregates, cleaning, filters, joins, ordering
from voltmere.schema import READING_COLUMNS
from voltmere.sources.tables import (
    read_devices,
    read_raw_samples,
    read_samples,
    read_table,
)


def clean_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 42-column fact table from the raw samples without writing it."""
    return cleaning.clean_samples(read_raw_samples(spark, data_dir))


def clean_text_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the string-typed samples and add calendar columns."""
    return cleaning.clean_text_samples(read_table(spark, data_dir, "samples_text"))


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw samples with the processed column names."""
    return cleaning.project_rename(read_raw_samples(spark, data_dir))


def require_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw readings with a non-null timestamp and device id."""
    return cleaning.require_keys(read_raw_samples(spark, data_dir)).select(
        *READING_COLUMNS
    )


def filter_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with a non-null charger and battery state, as the charger view requires."""
    complete_df = filters.filter_complete(
        read_samples(spark, data_dir), CHARGER_VIEW.keys
    )
    return complete_df.select(*READING_COLUMNS)


def filter_on_battery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings taken while discharging and unplugged."""
    return filters.filter_on_battery(read_samples(spark, data_dir)).select(
        *READING_COLUMNS
    )


def filter_low_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with a battery level of 15% or less taken before 18:00."""
    return filters.filter_low_before(read_samples(spark, data_dir)).select(
        *READING_COLUMNS
    )


def filter_long_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings taken more than a day after the last reboot."""
    long_uptime_df = filters.filter_long_uptime(read_samples(spark, data_dir))
    return long_uptime_df.select(*READING_COLUMNS, "up_time")


def filter_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices with a non-empty brand."""
    return filters.filter_non_empty(read_devices(spark, data_dir))


def filter_date_range(
    spark: SparkSession,
    data_dir: str,
    start: date | None = date(2024, 2, 1),
    end: date | None = date(2024, 2, 29),
) -> DataFrame:
    """Filter the daily charger view to a date range."""
    return filters.filter_date_range(
        CHARGER_VIEW.over(read_samples(spark, data_dir)), start, end
    )


def join_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich samples with their device's brand, model and OS version."""
    joined_df = joins.join_devices(
        read_samples(spark, data_dir), read_devices(spark, data_dir)
    )
    sample_columns = (
        "id AS sample_id",
        "device_id",
        "timestamp",
        "battery_state",
        "battery_level",
    )
    return joined_df.selectExpr(*sample_columns, "brand", "model", "os_version")


def unpublished_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose file is not yet in the lake, with the target object name."""
    readings_df = cleaning.require_keys(read_raw_samples(spark, data_dir)).select(
        sample_object_name().alias("object_name"), *READING_COLUMNS
    )
    published_df = read_table(spark, data_dir, "lake_objects")
    return joins.unpublished_rows(readings_df, published_df, "object_name")


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the raw samples, cleaned samples and devices."""
    raw_df = read_raw_samples(spark, data_dir)
    devices_df = read_devices(spark, data_dir)
    return aggregates.stage_counts(
        raw=raw_df, cleaned=cleaning.clean_samples(raw_df), devices=devices_df
    )


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples by date and reported battery health."""
    return aggregates.count_by(read_samples(spark, data_dir), ["date", "health"])


def distinct_devices_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct devices by country and network type."""
    samples_df = read_samples(spark, data_dir)
    return aggregates.distinct_devices_by(samples_df, ["country_code", "network_type"])


def average_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average battery level by hour of day and charger."""
    samples_df = read_samples(spark, data_dir)
    return aggregates.average_by(samples_df, ["hour", "charger"], "battery_level")


def share_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each network type's percentage of samples within each country."""
    counts_df = aggregates.count_by(
        read_samples(spark, data_dir), ["country_code", "network_type"]
    )
    return aggregates.share_within(counts_df, ["country_code"], "records")


def sort_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings sorted by device, timestamp and id."""
    readings_df = read_samples(spark, data_dir).select(*READING_COLUMNS)
    return ordering.sort_by(readings_df, ["device_id", "timestamp", "id"])


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three devices with the most samples."""
    device_counts_df = aggregates.count_by(read_samples(spark, data_dir), ["device_id"])
    return ordering.top_k(device_counts_df, "records", "device_id")
