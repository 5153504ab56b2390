"""Profiling queries for the tables in a data folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmere.operators import ordering
from voltmere.operators.aggregates import union_with_label
from voltmere.operators.cleaning import require_keys
from voltmere.profiling import columns, distribution
from voltmere.schema import READING_COLUMNS
from voltmere.sources.parquet import materialize
from voltmere.sources.tables import read_raw_samples, read_samples, read_table
from voltmere.workspace import create_work_folder

RAW_TABLES = ("samples_raw", "devices")
DELIVERED_TABLES = ("sample_updates", "device_updates", "samples_text")
PROFILE_SAMPLE_ROWS = 50_000
PREVIEW_ROWS = 5


def profile_raw_zone(
    spark: SparkSession, data_dir: str, destination: str = ""
) -> DataFrame:
    """Write and return the profile of both raw tables used to choose partition and clustering keys.

    Overwrites any existing report in ``destination``, which defaults to a new work folder.
    """
    report = _profile_tables(spark, data_dir, columns.key_profile)
    return materialize(
        report, destination or create_work_folder(spark, "raw-zone-profile")
    )


def describe_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns and declared types of every input table."""
    return _profile_tables(
        spark, data_dir, columns.describe_schema, RAW_TABLES + DELIVERED_TABLES
    )


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest-id raw samples as a deterministic subset, flagging the preview rows."""
    readings = read_raw_samples(spark, data_dir).select(*READING_COLUMNS)
    in_preview = (F.col("position") <= PREVIEW_ROWS).alias("in_preview")
    first_rows = ordering.head_rows(readings, PROFILE_SAMPLE_ROWS)
    return first_rows.select("position", in_preview, *READING_COLUMNS)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of missing values per raw sample column, highest first."""
    return columns.null_profile(read_raw_samples(spark, data_dir))


def partition_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns with temporal names in both raw tables, each with an example value."""
    return _profile_tables(spark, data_dir, columns.partition_candidates)


def cluster_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the low-cardinality raw sample columns and their three most frequent values."""
    return columns.cluster_candidates(read_raw_samples(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's three most frequent values, to reveal hot keys and placeholders."""
    return _profile_tables(spark, data_dir, columns.top_values)


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics for every raw sample column."""
    return columns.column_stats(read_raw_samples(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every raw column, as a cheap first pass on very large tables."""
    return _profile_tables(spark, data_dir, columns.approx_cardinality)


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate battery level, temperature, CPU usage and uptime percentiles per battery state."""
    return distribution.compute_sensor_quantiles(
        require_keys(read_raw_samples(spark, data_dir))
    )


def approx_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that send 5% or more of a day's samples and therefore bias the daily means."""
    return distribution.find_heavy_hitter_devices(read_samples(spark, data_dir))


def layout_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fact table's skew under each candidate partition or clustering key."""
    return distribution.measure_layout_skew(read_samples(spark, data_dir))


def stratified_profile_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 10% random sample that covers every battery state."""
    readings = read_samples(spark, data_dir).select(*READING_COLUMNS).drop("charger")
    return distribution.stratified_sample(readings)


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    profile_fn: Callable[[DataFrame], DataFrame],
    table_names: tuple[str, ...] = RAW_TABLES,
) -> DataFrame:
    profiles = {
        name: profile_fn(read_table(spark, data_dir, name)) for name in table_names
    }
    return union_with_label(profiles, "table_name")
