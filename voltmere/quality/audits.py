"""Cross-table consistency checks: table copies, device key integrity and lake reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmere.lake.retention import sample_object_name
from voltmere.operators.aggregates import (
    LEVEL_TOTAL_COLUMNS,
    count_by,
    level_totals,
    sum_columns,
)
from voltmere.operators.skew import join_salted


def summarize_by_day(samples: DataFrame) -> DataFrame:
    """Compute daily row, id and device counts and time range, which must match across copies."""
    return samples.groupBy("date").agg(
        F.count("*").alias("records"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_distinct("device_id").alias("unique_devices"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def compare_tables_by_day(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return both row counts per ``date`` and whether the rows are ``identical``.

    Shared columns are compared by a checksum, the sum of 64-bit row hashes including duplicates.
    It is independent of row order, so each table is only scanned and no input rows are shuffled.
    """
    shared_columns = [name for name in left.columns if name in right.columns]
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    row_hash = F.xxhash64(*shared_columns, *map(F.isnull, shared_columns)).cast(
        "decimal(20, 0)"
    )

    def compute_checksums(table: DataFrame, side: str) -> DataFrame:
        return table.groupBy("date").agg(
            F.count("*").alias(f"{side}_rows"), F.sum(row_hash).alias(f"{side}_sum")
        )

    checksums = compute_checksums(left, "left").join(
        compute_checksums(right, "right"), "date", "full"
    )
    identical = F.col("left_sum").eqNullSafe(F.col("right_sum")).alias("identical")
    return checksums.select("date", "left_rows", "right_rows", identical).fillna(0)


def audit_device_keys(samples: DataFrame, devices: DataFrame) -> DataFrame:
    """Return row counts, join output size and key status for each device id in either table."""
    device_counts = devices.groupBy(F.col("id").alias("device_id")).agg(
        F.count("*").alias("device_rows"),
        F.count_distinct(F.nullif("brand", F.lit(""))).alias("brands"),
    )
    sample_rows = F.col("sample_rows")
    device_rows = F.col("device_rows")
    status = (
        F.when(device_rows == 0, "orphan")
        .when(F.col("brands") > 1, "conflicting")
        .when(device_rows > 1, "repeated")
        .when(sample_rows == 0, "silent")
        .otherwise("ok")
    )
    return (
        count_by(samples, ["device_id"], "sample_rows")
        .join(device_counts, "device_id", "full")
        .fillna(0, ["sample_rows", "device_rows", "brands"])
        .select(
            "device_id",
            sample_rows,
            device_rows,
            (sample_rows * device_rows).alias("joined_rows"),
            "brands",
            status.alias("status"),
        )
    )


def reconcile_lake(samples: DataFrame, lake_objects: DataFrame) -> DataFrame:
    """Compare daily row count, device count and mean level of processed and published samples.

    ``samples`` must include ``source_file``; ``lake_objects`` must be unique on ``object_name``.
    """
    keyed_samples = samples.withColumn("object_name", sample_object_name())
    per_object = keyed_samples.groupBy("date", "device_id", "object_name").agg(
        *level_totals()
    )
    published_objects = lake_objects.select(
        "object_name", F.lit(True).alias("published")
    )
    joined = join_salted(
        per_object,
        published_objects,
        ["object_name"],
        "left",
        sample_from=keyed_samples,
    )

    def sum_published(name: str) -> Column:
        return F.sum(F.when(F.col("published"), F.col(name)).otherwise(0)).alias(
            f"lake_{name}"
        )

    per_device = joined.groupBy("date", "device_id").agg(
        *sum_columns(*LEVEL_TOTAL_COLUMNS), *map(sum_published, LEVEL_TOTAL_COLUMNS)
    )
    return per_device.groupBy("date").agg(
        F.sum("records").alias("processed_rows"),
        F.sum("lake_records").alias("published_rows"),
        F.count("*").alias("processed_devices"),
        F.count_if(F.col("lake_records") > 0).alias("published_devices"),
        F.try_divide(F.sum("level_sum"), F.sum("levels")).alias("processed_level"),
        F.try_divide(F.sum("lake_level_sum"), F.sum("lake_levels")).alias(
            "published_level"
        ),
        (F.sum("lake_records") == F.sum("records")).alias("complete"),
    )
