"""Data lake maintenance queries. Each reads a data directory and writes any tables to a new work folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from voltmere.lake import deliveries, erasure, history, retention
from voltmere.lake.rewrite import is_in_dates
from voltmere.operators.cleaning import clean_samples, require_keys
from voltmere.sources.parquet import write_parquet
from voltmere.sources.tables import (
    read_devices,
    read_raw_samples,
    read_samples,
    read_table,
)
from voltmere.workspace import create_work_folder

# Snapshot date of the lake_objects inventory table.
LISTING_DATE = date(2024, 6, 19)
# Default cutoff date for processing withdrawal requests.
ERASURE_DATE = date(2024, 3, 31)

_OUTPUT_COLUMNS = (
    "id",
    "device_id",
    "timestamp",
    "date",
    "battery_state",
    "charger",
    "battery_level",
)


def lake_retention(
    spark: SparkSession, data_dir: str, as_of: date = LISTING_DATE
) -> DataFrame:
    """Return the age, expiry status and sample count of each lake object."""
    plan_df = retention.plan_retention(
        read_table(spark, data_dir, "lake_objects"),
        require_keys(read_raw_samples(spark, data_dir)),
        create_work_folder(spark, "retention"),
        as_of,
    )
    return plan_df.select(
        "object_name", "size_bytes", "age_days", "expired", "sample_rows"
    )


def apply_retention(
    spark: SparkSession, data_dir: str, as_of: date = LISTING_DATE
) -> DataFrame:
    """Return the lake inventory with expired objects filtered out."""
    return retention.apply_retention(read_table(spark, data_dir, "lake_objects"), as_of)


def append_new_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial export, append each delivery's new samples and return a load report."""
    folder = create_work_folder(spark, "lake-samples")
    write_parquet(read_samples(spark, data_dir), folder)
    return deliveries.append_new_samples(
        read_table(spark, data_dir, "sample_updates"), folder
    )


def upsert_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late, resent and corrected samples into the fact table and return the result."""
    folder = f"{create_work_folder(spark, 'facts')}/samples"
    table = deliveries.create_fact_table(read_samples(spark, data_dir), folder)
    merged_df = deliveries.merge_samples(
        table, read_table(spark, data_dir, "sample_updates")
    )
    return merged_df.select(*_OUTPUT_COLUMNS, "delivered_at")


def upsert_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries into the device dimension and return one row per device."""
    folder = f"{create_work_folder(spark, 'dimension')}/devices"
    table = deliveries.create_device_table(read_devices(spark, data_dir), folder)
    return deliveries.merge_devices(
        table, read_table(spark, data_dir, "device_updates")
    )


def erase_devices(
    spark: SparkSession, data_dir: str, as_of: date = ERASURE_DATE
) -> DataFrame:
    """Delete the samples of withdrawn devices from the fact table and return the remaining rows."""
    samples_df = read_samples(spark, data_dir)
    folder = create_work_folder(spark, "facts")
    table = deliveries.get_fact_table(spark, f"{folder}/samples")
    table.create(samples_df)
    requests_df = read_table(spark, data_dir, "device_withdrawals")
    report_df, rewritten_days = erasure.erase_devices(
        table, requests_df, as_of, samples_df.schema
    )
    write_parquet(report_df, f"{folder}/erased_rows")
    return table.read(samples_df.schema).select(
        *_OUTPUT_COLUMNS, is_in_dates(rewritten_days).alias("day_rewritten")
    )


def device_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each device with its validity period (SCD Type 2)."""
    updates_df = read_table(spark, data_dir, "device_updates")
    return history.build_device_history(read_devices(spark, data_dir), updates_df)


def join_devices_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join exported and delivered samples to the device attributes valid at each sample's timestamp."""
    delivered_df = clean_samples(read_table(spark, data_dir, "sample_updates"))
    samples_df = read_samples(spark, data_dir).unionByName(delivered_df)
    joined_df = history.join_devices_as_of(samples_df, device_history(spark, data_dir))
    return joined_df.select(
        "id", "device_id", "timestamp", "version", "brand", "model", "os_version"
    )
