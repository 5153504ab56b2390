"""Per-file and per-export scan statistics for checking a folder before loading it."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltmere.operators.aggregates import union_with_label
from voltmere.profiling.files import schema_drift
from voltmere.sources import parquet
from voltmere.sources.files import relative_path

log = logging.getLogger(__name__)

# Count alias -> source column. Covers columns missing from older exports and one present in all.
MONITORED_COLUMNS = {
    "nfc_values": "nfc_enabled",
    "developer_values": "developer_mode",
    "delivered_values": "delivered_at",
    "level_values": "battery_level",
}


def compare_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts and id ranges per file for single-file, top-level and recursive scans."""
    first_file = parquet.require_parquet_files(spark, folder)[0]
    scans = {
        "single": parquet.scan_parquet_glob(spark, f"{folder}/{first_file}"),
        "top_level": parquet.scan_parquet_glob(spark, folder),
        "recursive": parquet.scan_parquet_glob(spark, folder, recursive=True),
    }
    ids_by_scan = {
        name: df.select("_metadata.file_path", "id") for name, df in scans.items()
    }
    path = relative_path(spark, F.col("file_path"), folder).alias("path")
    return (
        union_with_label(ids_by_scan, "scan")
        .groupBy("scan", "file_path")
        .agg(F.count("*").alias("row_count"), *_id_range_aggs())
        .select("scan", path, "row_count", "min_id", "max_id")
    )


def partial_load(
    spark: SparkSession, folder: str, n: int = parquet.FIRST_FILES
) -> DataFrame:
    """Return row count, device count and id range per file, opening only the first ``n`` files."""
    file_name = relative_path(spark, F.col("file_path"), folder)
    file_number = F.row_number().over(Window.orderBy(file_name))
    return (
        parquet.scan_first_files(spark, folder, n)
        .select("_metadata.file_path", "id", "device_id")
        .groupBy("file_path")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("device_id").alias("unique_devices"),
            *_id_range_aggs(),
        )
        .select(file_name.alias("file_name"), file_number.alias("file_number"), "*")
        .drop("file_path")
    )


def count_rows_per_export(
    samples: DataFrame, monitored_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Return row count, non-null counts of ``monitored_columns`` and max id per ``source_file``."""
    non_null_counts = (
        F.count(column).alias(name)
        for name, column in (monitored_columns or {}).items()
    )
    return samples.groupBy("source_file").agg(
        F.count("*").alias("row_count"), *non_null_counts, F.max("id").alias("max_id")
    )


def profile_schema_drift(
    spark: SparkSession,
    folder: str,
    monitored_columns: Mapping[str, str] = MONITORED_COLUMNS,
) -> DataFrame:
    """Profile each export using the merged schema, and log columns missing from some files."""
    for row in schema_drift(spark, folder).collect():
        log.warning("%s is missing from %d files", row.column_name, row.files_without)
    return count_rows_per_export(
        parquet.scan_with_merged_schema(spark, folder), monitored_columns
    )


def _id_range_aggs() -> list[Column]:
    return [F.min("id").alias("min_id"), F.max("id").alias("max_id")]
