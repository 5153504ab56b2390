"""Identify lake objects that are past their retention period. This module deletes nothing."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmere.operators.aggregates import count_by
from voltmere.sources.files import read_file_metadata
from voltmere.sources.parquet import read_with_schema, build_overwrite_writer

RETENTION_DAYS = 90


def sample_object_name() -> Column:
    """Derive a sample's lake object name from its ``source_file``."""
    return F.concat(F.lit("samples/"), "source_file")


def list_objects(spark: SparkSession, lake_dir: str) -> DataFrame:
    """List the non-empty files in a lake, for storage that provides no inventory."""
    column_mapping = {"path": "object_name", "modified_at": "stored_at"}
    return read_file_metadata(spark, lake_dir).withColumnsRenamed(column_mapping)


def with_expiry(
    objects_df: DataFrame, as_of: date, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Add ``age_days`` and ``expired``. Age is measured from ``stored_at``, not event time."""
    age_days = F.datediff(F.lit(as_of), F.col("stored_at").cast("date"))
    return objects_df.withColumns(
        {"age_days": age_days, "expired": age_days >= retention_days}
    )


def apply_retention(
    objects_df: DataFrame, as_of: date, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return the objects that are still within their retention period on ``as_of``."""
    return (
        with_expiry(objects_df, as_of, retention_days)
        .filter(~F.col("expired"))
        .select(*objects_df.columns)
    )


def plan_retention(
    objects_df: DataFrame,
    samples_df: DataFrame,
    plan_dir: str,
    as_of: date,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Write a plan of which objects to keep or delete, with the sample count of each.

    The plan is written to the ``fate=keep`` and ``fate=delete`` partitions of ``plan_dir`` and
    returned as one DataFrame. ``samples_df`` must have a ``source_file`` column.
    """
    sample_counts_df = count_by(samples_df, ["source_file"], "sample_rows").select(
        sample_object_name().alias("object_name"), "sample_rows"
    )
    plan_df = (
        with_expiry(objects_df, as_of, retention_days)
        .join(sample_counts_df, "object_name", "left")
        .fillna(0, ["sample_rows"])
        .withColumn("fate", F.when(F.col("expired"), "delete").otherwise("keep"))
    )
    build_overwrite_writer(plan_df).partitionBy("fate").parquet(plan_dir)
    return read_with_schema(objects_df.sparkSession, plan_dir, plan_df.schema)
