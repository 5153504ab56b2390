"""Small-file compaction for a date-partitioned lake."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmere.functions.numbers import BYTES_PER_MIB
from voltmere.lake.rewrite import StoredTable, filter_by_dates
from voltmere.schema import SAMPLE_CLUSTER_KEYS
from voltmere.sources.files import read_file_metadata
from voltmere.sources.tables import PARQUET_GLOB, create_metadata_df

TARGET_FILE_BYTES = 256 * BYTES_PER_MIB


def get_partition_file_stats(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the data file count, total size and file path digest of each ``date`` partition."""
    partition_date = F.regexp_extract("path", "^date=([^/]+)/", 1).cast("date")
    return (
        read_file_metadata(spark, table_path, PARQUET_GLOB)
        .groupBy(partition_date.alias("date"))
        .agg(
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("size_bytes"),
            F.bit_xor(F.xxhash64("path")).alias("digest"),
        )
    )


def compact(
    spark: SparkSession,
    table_path: str,
    target_bytes: int = TARGET_FILE_BYTES,
    cluster_keys: Sequence[str] = SAMPLE_CLUSTER_KEYS,
) -> DataFrame:
    """Compact partitions whose average file size is below half of ``target_bytes``.

    Each is rewritten into as few files as the target allows, with one task per file. Row contents
    are unchanged. Returns ``files_before`` and ``files_after`` for every ``date``.
    """
    table = StoredTable(spark, table_path, cluster_keys)
    table.recover()
    partition_stats = (
        get_partition_file_stats(spark, table_path)
        .select("date", "files", "size_bytes")
        .collect()
    )
    plan, file_count = [], 0
    for partition_date, num_files, size_bytes in partition_stats:
        if num_files > 1 and 2 * size_bytes < num_files * target_bytes:
            num_output_files = -(-size_bytes // target_bytes)
            plan.append((partition_date, file_count, num_output_files))
            file_count += num_output_files
    if plan:
        # One row per date partition, so it is small enough to broadcast.
        plan_df = create_metadata_df(
            spark, plan, "date date, _first_file int, _files int"
        )
        row_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        df = (
            filter_by_dates(
                table.read(), [partition_date for partition_date, _, _ in plan]
            )
            .withColumn("_file", row_hash)
            .join(F.broadcast(plan_df), "date")
            .withColumn(
                "_file", (F.col("_first_file") + F.pmod("_file", "_files")).cast("int")
            )
        )
        table.rewrite(df.drop("_first_file", "_files"), file_count=file_count)
    before = create_metadata_df(
        spark, (row[:2] for row in partition_stats), "date date, files_before bigint"
    )
    after = get_partition_file_stats(spark, table_path).selectExpr(
        "date", "files AS files_after"
    )
    return before.join(after, "date")


def compact_and_count(
    spark: SparkSession, table_path: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a samples table and return file, record and distinct id counts per partition."""
    file_counts = compact(spark, table_path, target_bytes)
    by_date = (
        spark.read.schema("id bigint, date date").parquet(table_path).groupBy("date")
    )
    row_counts = by_date.agg(
        F.count("*").alias("records"), F.count_distinct("id").alias("distinct_ids")
    )
    return file_counts.join(row_counts, "date")
