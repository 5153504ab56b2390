"""CLI subcommands.

Parameters after ``spark`` become positional arguments, or options if they have a default.
Commands with output to display return it as a DataFrame.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from voltmere.dashboard import stored
from voltmere.functions.numbers import BYTES_PER_MIB
from voltmere.lake import compaction, deliveries, erasure, retention
from voltmere.lake import publish as publishing
from voltmere.named_queries import named_queries, parse_parameters
from voltmere.plans import database as database_job
from voltmere.plans import delivery
from voltmere.plans import transform as transform_job
from voltmere.plans import warehouse as warehouse_job
from voltmere.profiling import files, scans
from voltmere.quality import audits, validation
from voltmere.sources.jdbc import SETTINGS_PREFIX, Database
from voltmere.sources.queries import sql_over_views
from voltmere.sources.tables import (
    read_devices,
    read_raw_samples,
    read_samples,
    read_table,
)
from voltmere.streaming import dashboard, devices, ingest, runtime, sessions

FILE_REPORTS = {
    "inventory": files.file_inventory,
    "footers": files.file_summary,
    "tables": files.dataset_summary,
    "row-counts": files.file_row_counts,
    "drift": files.schema_drift,
    "scans": scans.compare_scans,
    "partial-load": scans.partial_load,
}
STREAMS = {
    "clean": ingest.start_cleaning,
    "dedupe": ingest.start_deduplication,
    "charger-daily": dashboard.start_charger_daily,
    "sliding-level": dashboard.start_sliding_level,
    "latest-state": devices.start_latest_state,
    "sessions": sessions.start_sessions,
}


def transform(spark: SparkSession, raw_dir: str, processed_dir: str) -> None:
    """Overwrite the processed zone with the cleaned samples and a copy of the devices table."""
    transform_job.transform(spark, raw_dir, processed_dir)


def validate(spark: SparkSession, raw_dir: str, folder: str) -> None:
    """Validate the raw samples and write them as accepted or quarantined."""
    validation.validate(
        read_raw_samples(spark, raw_dir), read_devices(spark, raw_dir), folder
    )


def load_database(spark: SparkSession, processed_dir: str) -> None:
    """Load the processed zone into the configured database, overwriting its tables."""
    database_job.load_database(spark, processed_dir, _get_configured_database(spark))


def refresh_database(
    spark: SparkSession,
    raw_dir: str,
    processed_dir: str,
    retry_pause_seconds: float = 300.0,
) -> None:
    """Transform the raw zone and then load the configured database."""
    database = _get_configured_database(spark)
    database_job.refresh_database(
        spark, raw_dir, processed_dir, database, retry_pause_seconds
    )


def publish(
    spark: SparkSession, processed_dir: str, lake_dir: str, first_files: int = 0
) -> DataFrame:
    """Copy processed files missing from the lake, optionally only the first N per table."""
    return publishing.publish(
        spark, processed_dir, lake_dir, max_files=first_files or None
    )


def refresh_warehouse(
    spark: SparkSession,
    processed_dir: str,
    lake_dir: str,
    database: str,
    retry_pause_seconds: float = 300.0,
) -> DataFrame:
    """Publish to the lake, then rebuild the warehouse's tables and views."""
    warehouse_job.refresh_warehouse(
        spark, processed_dir, lake_dir, database, retry_pause_seconds
    )
    return warehouse_job.describe_warehouse(spark, database)


def append_samples(spark: SparkSession, delivery_dir: str, lake_dir: str) -> DataFrame:
    """Append incoming samples whose ID is not already in the lake."""
    updates = read_table(spark, delivery_dir, "sample_updates")
    return deliveries.append_new_samples(updates, f"{lake_dir}/samples")


def erase_devices(
    spark: SparkSession, requests_dir: str, tables_dir: str, as_of: str
) -> DataFrame:
    """Delete the samples of devices withdrawn as of a date and report counts per device."""
    table = deliveries.get_fact_table(spark, f"{tables_dir}/samples")
    requests = read_table(spark, requests_dir, "device_withdrawals")
    return erasure.erase_devices(table, requests, date.fromisoformat(as_of))[0]


def tiles(
    spark: SparkSession, tables_dir: str, start: str = "", end: str = ""
) -> DataFrame:
    """Show both dashboard tiles for a date range using only the stored aggregates."""
    bounds = (date.fromisoformat(day) if day else None for day in (start, end))
    return stored.serve_tiles(spark, stored.get_aggregates_folder(tables_dir), *bounds)


def compare(spark: SparkSession, data_dir: str, other_dir: str) -> DataFrame:
    """List the dates on which the samples in two data folders differ."""
    comparison = audits.compare_tables_by_day(
        read_samples(spark, data_dir), read_samples(spark, other_dir)
    )
    return comparison.filter("NOT identical").orderBy("date")


def compact(
    spark: SparkSession,
    folder: str,
    target_mib: int = compaction.TARGET_FILE_BYTES // BYTES_PER_MIB,
) -> DataFrame:
    """Compact the small files of a date-partitioned table."""
    return compaction.compact(spark, folder, target_mib * BYTES_PER_MIB)


def list_expired(
    spark: SparkSession, lake_dir: str, as_of: str, days: int = retention.RETENTION_DAYS
) -> DataFrame:
    """List lake files past their retention period as of a date, without deleting them."""
    objects = retention.list_objects(spark, lake_dir)
    return retention.with_expiry(objects, date.fromisoformat(as_of), days).filter(
        "expired"
    )


def inspect_files(spark: SparkSession, report: str, folder: str) -> DataFrame:
    """Profile the files of a zone or table."""
    return FILE_REPORTS[report](spark, folder)


def stream(
    spark: SparkSession, job: str, inbox: str, folder: str, every: str = ""
) -> None:
    """Process the sample files in an inbox once, or on a trigger interval such as '1 minute'."""
    STREAMS[job](
        runtime.read_sample_stream(spark, inbox), folder, every
    ).awaitTermination()


def stream_alerts(
    spark: SparkSession, inbox: str, data_dir: str, folder: str, every: str = ""
) -> None:
    """Stream low-battery alerts to a table, enriched with device brands from a data folder."""
    raw_samples = runtime.read_sample_stream(spark, inbox)
    device_dim = read_devices(spark, data_dir)
    devices.start_low_battery_alerts(
        raw_samples, device_dim, folder, every
    ).awaitTermination()


def query(
    spark: SparkSession, name: str, data_dir: str, parameters: str = ""
) -> DataFrame:
    """Run a named query against a data folder, with parameters such as 'start=2024-05-01'."""
    query_func = named_queries()[name]
    try:
        kwargs = parse_parameters(query_func, parameters)
    except ValueError as exc:
        raise SystemExit(str(exc)) from None
    return query_func(spark, data_dir, **kwargs)


def sql(spark: SparkSession, statement: str, data_dir: str) -> DataFrame:
    """Run SQL against a data folder's tables, exposed as the samples and devices views."""
    return sql_over_views(spark, data_dir, statement)


def _get_configured_database(spark: SparkSession) -> Database:
    database = Database.configured(spark)
    if database is None:
        raise SystemExit(f"Name the database in the setting {SETTINGS_PREFIX}url")
    return database


COMMANDS = (
    transform,
    validate,
    load_database,
    refresh_database,
    publish,
    refresh_warehouse,
    warehouse_job.raw_to_dashboard,
    warehouse_job.query_warehouse,
    append_samples,
    delivery.create_tables,
    delivery.apply_delivery,
    delivery.merge_samples,
    delivery.merge_devices,
    delivery.refresh_aggregates,
    erase_devices,
    tiles,
    compare,
    compact,
    list_expired,
    inspect_files,
    stream,
    stream_alerts,
    query,
    sql,
)
