"""Queries that round-trip the input tables through other formats and storage layouts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from voltmere import workspace
from voltmere.operators.cleaning import clean_samples
from voltmere.schema import READING_COLUMNS
from voltmere.sources import catalog, csv_files, jdbc, parquet
from voltmere.sources.tables import (
    read_devices,
    read_raw_samples,
    read_samples,
    read_table,
)
from voltmere.tasks import run_concurrently

# Pre-aggregating reduces the join input to one row per device and health value.
BATTERY_HEALTH_BY_OS = """
    WITH per_device AS (
        SELECT device_id, health, count(*) AS records, max(date) AS last_date
        FROM samples
        GROUP BY device_id, health
    )
    SELECT os_version, health,
           sum(records) AS records,
           count(DISTINCT device_id) AS unique_devices,
           max(last_date) AS last_date
    FROM per_device JOIN devices ON devices.id = per_device.device_id
    GROUP BY os_version, health
"""


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw samples and devices to CSV, then read the samples back."""
    raw_samples = read_raw_samples(spark, data_dir)
    folder = workspace.create_work_folder(spark, "csv")
    run_concurrently(
        spark,
        lambda: csv_files.export_csv(raw_samples, f"{folder}/samples"),
        lambda: csv_files.export_csv(
            read_devices(spark, data_dir), f"{folder}/devices"
        ),
    )
    return csv_files.import_csv(spark, f"{folder}/samples", raw_samples.schema)


def write_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the devices to a Parquet folder and read them back."""
    folder = workspace.create_work_folder(spark, "devices")
    parquet.write_parquet(read_devices(spark, data_dir), folder)
    return parquet.scan_parquet_dir(spark, folder)


def jdbc_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the ``devices`` database table and read it back."""
    database = jdbc.Database.configured(spark) or jdbc.Database.embedded(spark)
    jdbc.jdbc_replace(read_devices(spark, data_dir), database, "devices")
    return jdbc.jdbc_read(spark, database, "devices")


def jdbc_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cleaned sample updates to an empty database table and read it back."""
    database = jdbc.Database.configured(spark) or jdbc.Database.embedded(spark)
    updates_df = clean_samples(read_table(spark, data_dir, "sample_updates"))
    jdbc.jdbc_create_empty(updates_df, database, "delivered_samples")
    jdbc.jdbc_append(updates_df, database, "delivered_samples")
    return jdbc.jdbc_read(spark, database, "delivered_samples")


def state_time_lookup(
    spark: SparkSession,
    data_dir: str,
    state: str = "Charging",
    start: str | date = "2024-02-01",
    end: str | date = "2024-02-08",
) -> DataFrame:
    """Write samples clustered by battery state and time, then query one state and time range."""
    samples = read_samples(spark, data_dir)
    folder = workspace.create_work_folder(spark, "state-time")
    parquet.write_state_time_index(samples, folder)
    indexed_df = parquet.read_with_schema(spark, folder, samples.schema)
    return parquet.lookup_by_state_and_time(indexed_df, state, start, end).select(
        *READING_COLUMNS
    )


def typed_range_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the samples into a narrow table partitioned by month and return it."""
    table_name = f"{workspace.create_work_database(spark, 'narrow')}.samples"
    catalog.write_range_partitioned_table(read_samples(spark, data_dir), table_name)
    return spark.table(table_name)


def sql_over_views(
    spark: SparkSession, data_dir: str, statement: str = BATTERY_HEALTH_BY_OS
) -> DataFrame:
    """Run SQL against ``samples`` and ``devices``. Defaults to battery health by OS version."""
    samples = read_samples(spark, data_dir)
    devices = read_devices(spark, data_dir)
    return catalog.run_sql_with_views(
        spark, statement, samples=samples, devices=devices
    )
