"""Incremental loading of daily deliveries: appending new samples or upserting corrections."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltmere.lake.rewrite import StoredTable, collect_distinct_dates, filter_by_dates
from voltmere.operators.aggregates import count_by
from voltmere.operators.cleaning import clean_samples
from voltmere.operators.ordering import first_per_group
from voltmere.operators.skew import distinct_rows, compute_num_partitions
from voltmere.schema import DEVICE_CLUSTER_KEYS, SAMPLE_CLUSTER_KEYS
from voltmere.sources import storage
from voltmere.sources.parquet import read_with_schema, build_overwrite_writer
from voltmere.sources.tables import create_metadata_df
from voltmere.workspace import materialize

# Sort columns for deduplicating devices, in priority order. The greatest row is the current one.
DEVICE_PRECEDENCE = (
    "delivered_at",
    "created_at",
    "brand",
    "manufacturer",
    "model",
    "os_version",
    "kernel_version",
    "is_root",
)

_TOMBSTONE_SCHEMA = "id bigint, removed_at timestamp_ntz"


def append_new_samples(updates: DataFrame, table_path: str) -> DataFrame:
    """Append one row per new id to the processed samples at ``table_path``.

    The earliest valid version of each id is kept, so loading several deliveries at once is
    equivalent to applying them oldest first. Existing files are never modified, and a rerun
    appends only missing ids. Returns load statistics for each delivery.
    """
    cleaned = clean_samples(updates, keep=["delivered_at"])
    existing = read_with_schema(
        updates.sparkSession, table_path, cleaned.drop("delivered_at").schema
    )
    rows_before = existing.count()
    deduplicated = first_per_group(cleaned, ["id"], ["delivered_at"])
    existing_ids = _distinct_ids(existing).join(
        _distinct_ids(updates), "id", "left_semi"
    )
    new_samples = materialize(
        deduplicated.join(existing_ids, "id", "left_anti"), "new-samples"
    )
    new_samples.drop("delivered_at").write.mode("append").parquet(table_path)

    is_rejected = F.col("timestamp").isNull() | F.col("device_id").isNull()
    input_counts = updates.groupBy("delivered_at").agg(
        F.count("*").alias("rows_read"), F.count_if(is_rejected).alias("rejected_rows")
    )
    appended = F.coalesce("appended_rows", F.lit(0))
    return input_counts.join(
        count_by(new_samples, ["delivered_at"], "appended_rows"), "delivered_at", "left"
    ).select(
        "delivered_at",
        "rows_read",
        "rejected_rows",
        appended.alias("appended_rows"),
        (F.col("rows_read") - F.col("rejected_rows") - appended).alias("skipped_rows"),
        (rows_before + F.sum(appended).over(Window.orderBy("delivered_at"))).alias(
            "lake_rows"
        ),
    )


def get_fact_table(spark: SparkSession, table_path: str) -> StoredTable:
    """Return the fact table for merges: one row per id, processed columns and ``delivered_at``."""
    return StoredTable(spark, table_path, SAMPLE_CLUSTER_KEYS)


def create_fact_table(samples: DataFrame, table_path: str) -> StoredTable:
    """Create the fact table from the initial export, with a null ``delivered_at``."""
    table = get_fact_table(samples.sparkSession, table_path)
    table.create(_with_null_delivered_at(distinct_rows(samples, "id")))
    if storage.exists(table.spark, _get_tombstone_folder(table)):
        build_overwrite_writer(
            create_metadata_df(table.spark, [], _TOMBSTONE_SCHEMA)
        ).parquet(_get_tombstone_folder(table))
    return table


def merge_samples(table: StoredTable, updates: DataFrame) -> DataFrame:
    """Upsert the latest delivered row for each id and return the merged table.

    A row with a null timestamp or device id is treated as a delete. Only affected partitions are
    rewritten; finding them reads just ``id`` and ``delivered_at`` from the others. Deletes are
    stored as tombstones next to the table, so deliveries may be replayed or arrive out of order.
    """
    schema = clean_samples(updates, keep=["delivered_at"]).schema
    existing = table.read(schema)
    # If the ids are too large to broadcast, their partition count sets the table sort's parallelism.
    num_partitions = compute_num_partitions(existing)
    existing_versions = existing.join(
        _distinct_ids(updates).repartition(num_partitions, "id"), "id", "left_semi"
    ).selectExpr("id", "date AS stored_date", "delivered_at AS stored_version")
    latest = first_per_group(updates, ["id"], [F.desc("delivered_at")])
    changes = materialize(
        _with_removal_times(table, latest)
        .join(existing_versions, "id", "left")
        .filter("stored_version IS NULL OR stored_version < delivered_at")
        .filter("removed_at IS NULL OR removed_at <= delivered_at"),
        "sample-changes",
    )
    # Write tombstones before the rewrite, so a failure in between can't leave a delete unrecorded.
    deletes = changes.filter("timestamp IS NULL OR device_id IS NULL")
    new_deletes = deletes.filter("removed_at IS DISTINCT FROM delivered_at")
    if not new_deletes.isEmpty():
        tombstones = new_deletes.selectExpr("id", "delivered_at AS removed_at")
        tombstones.write.mode("append").parquet(_get_tombstone_folder(table))
    upserts = clean_samples(changes, keep=["delivered_at"])
    previous_dates = changes.selectExpr("stored_date AS date").filter(
        "date IS NOT NULL"
    )
    affected_dates = collect_distinct_dates(
        upserts.select("date").union(previous_dates)
    )
    if not affected_dates:
        return existing
    superseded_ids = (
        changes.filter("stored_date IS NOT NULL")
        .select("id")
        .repartition(num_partitions, "id")
    )
    unchanged = filter_by_dates(existing, affected_dates).join(
        superseded_ids, "id", "left_anti"
    )
    table.rewrite(unchanged.unionByName(upserts), affected_dates)
    return table.read(schema)


def get_device_table(spark: SparkSession, table_path: str) -> StoredTable:
    """Return the dimension for merges: one row per id, device columns and ``delivered_at``."""
    return StoredTable(spark, table_path, DEVICE_CLUSTER_KEYS, by_day=False)


def create_device_table(devices: DataFrame, table_path: str) -> StoredTable:
    """Create the device dimension from the initial export, deduplicated by id."""
    table = get_device_table(devices.sparkSession, table_path)
    table.create(get_latest_devices(_with_null_delivered_at(devices)))
    return table


def merge_devices(table: StoredTable, updates: DataFrame) -> DataFrame:
    """Upsert devices and return the merged dimension.

    Deliveries may be replayed or arrive out of order.
    """
    table.rewrite(get_latest_devices(table.read().unionByName(updates)))
    return table.read()


def get_latest_devices(versions: DataFrame) -> DataFrame:
    """Return the latest row for each device id by ``DEVICE_PRECEDENCE``, with nulls sorted last."""
    return first_per_group(
        versions, ["id"], [F.desc_nulls_last(name) for name in DEVICE_PRECEDENCE]
    )


def _get_tombstone_folder(table: StoredTable) -> str:
    return f"{table.folder.rstrip('/')}.removed"


def _with_removal_times(table: StoredTable, updates: DataFrame) -> DataFrame:
    """Add ``removed_at``: the delivery time of the id's latest tombstone, if any."""
    if not storage.exists(table.spark, _get_tombstone_folder(table)):
        return updates.withColumn("removed_at", F.lit(None).cast("timestamp_ntz"))
    tombstones = table.spark.read.schema(_TOMBSTONE_SCHEMA).parquet(
        _get_tombstone_folder(table)
    )
    latest = tombstones.groupBy("id").agg(F.max("removed_at").alias("removed_at"))
    return updates.join(latest, "id", "left")


def _distinct_ids(df: DataFrame) -> DataFrame:
    return df.select("id").distinct()


def _with_null_delivered_at(df: DataFrame) -> DataFrame:
    return df.withColumn("delivered_at", F.lit(None).cast("timestamp_ntz"))
