"""Run batch jobs on a data folder. Each writes to a new working folder and queries its output."""

from dataclasses import astuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmere import workspace
from voltmere.dashboard.stored import get_aggregates_folder, read_aggregate
from voltmere.dashboard.views import CHARGER_VIEW
from voltmere.operators.aggregates import union_with_label
from voltmere.plans import delivery, warehouse
from voltmere.sources.jdbc import Database, jdbc_read
from voltmere.sources.parquet import write_parquet
from voltmere.sources.tables import create_metadata_df, read_devices, read_samples

STAGE_COUNT_SCHEMA = (
    "stage string, table_name string, row_count bigint, column_count int"
)


def warehouse_samples_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse fact table and summarise it by partition and clustering keys."""
    lake_dir, database = _create_empty_warehouse(spark)
    write_parquet(read_samples(spark, data_dir), f"{lake_dir}/samples")
    warehouse.build_samples(spark, lake_dir, database)
    grouped = spark.table(f"{database}.samples").groupBy(
        "date", "battery_state", "charger"
    )
    return grouped.agg(
        F.count("*").alias("records"), *_id_count_and_time_range("timestamp")
    )


def warehouse_devices_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse device dimension and return it as stored."""
    lake_dir, database = _create_empty_warehouse(spark)
    write_parquet(read_devices(spark, data_dir), f"{lake_dir}/devices")
    warehouse.build_devices(spark, lake_dir, database)
    return spark.table(f"{database}.devices")


def daily_delivery_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial export, apply the daily delivery and return the stored charger aggregate."""
    tables_dir = workspace.create_work_folder(spark, "tables")
    delivery.create_tables(spark, data_dir, tables_dir)
    delivery.apply_delivery(spark, data_dir, tables_dir)
    return read_aggregate(spark, get_aggregates_folder(tables_dir), CHARGER_VIEW)


def _create_empty_warehouse(spark: SparkSession) -> tuple[str, str]:
    return workspace.create_work_folder(spark, "lake"), workspace.create_work_database(
        spark, "warehouse"
    )


def _id_count_and_time_range(timestamp_column: str) -> list[Column]:
    return [
        F.count_distinct("id").alias("distinct_ids"),
        F.min(timestamp_column).alias("first_time"),
        F.max(timestamp_column).alias("last_time"),
    ]
