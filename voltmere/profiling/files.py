"""File-level profiles of a zone, built from file listings and Parquet footers without reading rows.

The unpartitioned windows run over one row per file, a listing that Spark already holds on the
driver for any scan.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltmere.functions.numbers import BYTES_PER_MIB, convert_units, round_to
from voltmere.sources.files import list_files, read_parquet_footers


def file_inventory(spark: SparkSession, root: str, limit: int = 30) -> DataFrame:
    """List the first ``limit`` files under ``root`` by path, with sizes and total file count."""
    files = list_files(spark, root)
    first_files = files.orderBy("path").limit(limit)
    return first_files.select(
        "path",
        F.row_number().over(Window.orderBy("path")).alias("position"),
        files.agg(F.count("*")).scalar().alias("total_files"),
        _size_mib().alias("size_mib"),
    )


def file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Return the size, columns and row count, or read error, of each Parquet file in ``root``."""
    return read_parquet_footers(spark, root).select(
        "path",
        F.col("error").isNull().alias("readable"),
        F.array_size("column_names").alias("column_count"),
        F.array_join("column_names", ",").alias("column_names"),
        "row_count",
        round_to(_size_mib(), 2).alias("size_mib"),
        "error",
    )


def file_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count of each file in a table, with a running total in file name order."""
    path_window = Window.orderBy("path")
    global_window = Window.partitionBy()
    return _read_footers_strict(spark, folder, recursive=False).select(
        F.col("path").alias("file_name"),
        F.row_number().over(path_window).alias("file_number"),
        F.count("*").over(global_window).cast("int").alias("file_count"),
        "row_count",
        F.sum("row_count").over(path_window).alias("cumulative_rows"),
        F.sum("row_count").over(global_window).alias("total_rows"),
    )


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count files, columns and rows per subfolder of ``root`` that directly holds Parquet files."""
    path_parts = F.split("path", "/")
    return (
        _read_footers_strict(spark, root, recursive=True)
        .filter(F.size(path_parts) == 2)
        .groupBy(path_parts[0].alias("table_name"))
        .agg(
            F.count("*").alias("file_count"),
            F.min(path_parts[1]).alias("first_file"),
            F.min_by(F.size("column_names"), "path").alias("column_count"),
            F.sum("row_count").alias("row_count"),
        )
    )


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns missing from some of a table's files, and count files with and without each."""
    schema_counts = (
        _read_footers_strict(spark, folder, recursive=False)
        .groupBy("column_names")
        .agg(F.count("row_count").alias("files"))
        .withColumn("all_files", F.sum("files").over(Window.partitionBy()))
    )
    files_with = F.sum("files")
    return (
        schema_counts.withColumn("column_name", F.explode("column_names"))
        .groupBy("column_name")
        .agg(
            files_with.alias("files_with"),
            (F.max("all_files") - files_with).alias("files_without"),
        )
        .filter(F.col("files_without") > 0)
    )


def _size_mib() -> Column:
    return convert_units(F.col("size_bytes"), BYTES_PER_MIB)


def _read_footers_strict(spark: SparkSession, root: str, recursive: bool) -> DataFrame:
    """Read footers. Evaluating ``row_count`` raises on a corrupt file, to prevent wrong totals."""
    read_error = F.raise_error(F.format_string("Can't read %s: %s", "path", "error"))
    footers = read_parquet_footers(spark, root, recursive)
    return footers.withColumn("row_count", F.coalesce("row_count", read_error))
