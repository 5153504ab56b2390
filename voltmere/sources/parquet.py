"""Parquet readers and writers, with partitioning and clustering for data skipping."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltmere.functions.clock import timestamp_ntz_literal
from voltmere.sources.files import list_file_names, require_not_source_folder
from voltmere.sources.tables import PARQUET_GLOB

# Default number of files to read in a partial load.
FIRST_FILES = 10


def scan_parquet_dir(spark: SparkSession, folder: str) -> DataFrame:
    """Read all Parquet files directly in ``folder``. Raises if there are none."""
    require_parquet_files(spark, folder)
    return scan_parquet_glob(spark, folder)


def scan_parquet_glob(
    spark: SparkSession, path: str, glob: str = PARQUET_GLOB, recursive: bool = False
) -> DataFrame:
    """Read one Parquet file, or a folder's files matching ``glob``, optionally recursively."""
    return spark.read.parquet(path, pathGlobFilter=glob, recursiveFileLookup=recursive)


def scan_first_files(
    spark: SparkSession, folder: str, n: int = FIRST_FILES
) -> DataFrame:
    """Read the first ``n`` Parquet files in ``folder`` by name, without opening the others."""
    file_names = require_parquet_files(spark, folder)[:n]
    return spark.read.parquet(*(f"{folder}/{name}" for name in file_names))


def scan_with_merged_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Read Parquet files with schema merging. Columns match by name; missing ones are null."""
    return spark.read.parquet(folder, pathGlobFilter=PARQUET_GLOB, mergeSchema=True)


def require_parquet_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of Parquet files directly in ``folder``. Raises if there are none."""
    file_names = list_file_names(spark, folder, PARQUET_GLOB, recursive=False)
    if not file_names:
        raise FileNotFoundError(f"No Parquet file in {folder}")
    return file_names


def read_with_schema(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a possibly empty table with ``schema``, keeping partition columns in schema order."""
    return spark.read.schema(schema).parquet(folder).selectExpr(*schema.names)


def write_parquet(rows: DataFrame, folder: str) -> int:
    """Overwrite ``folder`` with ``rows`` and return the row count observed during the write."""
    require_not_source_folder(rows, folder)
    observation = Observation()
    build_overwrite_writer(
        rows.observe(observation, F.count("*").alias("rows"))
    ).parquet(folder)
    return observation.get["rows"]


def materialize(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with ``rows`` and return a DataFrame backed by the written files."""
    require_not_source_folder(rows, folder)
    build_overwrite_writer(rows).parquet(folder)
    return read_with_schema(rows.sparkSession, folder, rows.schema)


def build_overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites the entire target, ignoring the session's overwrite mode."""
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def cluster_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows so each output file covers a narrow range of ``keys``.

    The source partition ID acts as a salt, so a hot key can be spread across as many tasks as
    it needs.
    """
    return rows.repartitionByRange(*keys, F.spark_partition_id()).sortWithinPartitions(
        *keys
    )


def repartition_for_write(
    rows: DataFrame, partition_column: str, cluster_keys: Sequence[str] = ()
) -> DataFrame:
    """Rebalance rows for a partitioned write, with each file sorted by ``cluster_keys``.

    No sampling is needed, so the input is read once. Adaptive execution splits skewed partitions.
    """
    rebalanced_df = rows.hint("rebalance", partition_column)
    return (
        rebalanced_df.sortWithinPartitions(partition_column, *cluster_keys)
        if cluster_keys
        else rebalanced_df
    )


def by_day(rows: DataFrame, cluster_keys: Sequence[str] = ()) -> DataFrame:
    """Apply :func:`repartition_for_write` for a table partitioned by ``date``."""
    return repartition_for_write(rows, "date", cluster_keys)


def write_by_day(
    rows: DataFrame, folder: str, cluster_keys: Sequence[str] = ()
) -> None:
    """Overwrite ``folder`` with a Parquet table partitioned by ``date``."""
    build_overwrite_writer(by_day(rows, cluster_keys)).partitionBy("date").parquet(
        folder
    )


def write_state_time_index(samples: DataFrame, folder: str) -> None:
    """Write samples clustered by battery state and timestamp.

    Parquet's min/max statistics for each row group and page then allow data skipping, much like
    a database index on those two columns.
    """
    build_overwrite_writer(
        cluster_by_keys(samples, ["battery_state", "timestamp"])
    ).parquet(folder)


def lookup_by_state_and_time(
    indexed_df: DataFrame, state: str, start: str | date, end: str | date
) -> DataFrame:
    """Return samples in one battery state from ``start`` (inclusive) to ``end`` (exclusive)."""
    timestamp = F.col("timestamp")
    in_range = (timestamp >= timestamp_ntz_literal(start)) & (
        timestamp < timestamp_ntz_literal(end)
    )
    return indexed_df.filter((F.col("battery_state") == state) & in_range)
