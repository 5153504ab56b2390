"""Daily incremental load: upsert a delivery into the stored tables without rebuilding them.

The tables folder contains ``samples`` and ``devices``, each with one row per id, and the
dashboard's ``aggregates``. It can be queried like any data folder.
"""

import logging

from pyspark.sql import SparkSession

from voltmere.dashboard.stored import get_aggregates_folder, refresh_changed_partitions
from voltmere.lake import deliveries
from voltmere.sources.tables import read_devices, read_samples, read_table
from voltmere.tasks import retry_once, run_concurrently

log = logging.getLogger(__name__)


def create_tables(spark: SparkSession, data_dir: str, tables_dir: str) -> None:
    """Create the merge target tables and their aggregates from an initial export."""
    samples_df = read_samples(spark, data_dir)
    devices_df = read_devices(spark, data_dir)
    run_concurrently(
        spark,
        lambda: deliveries.create_fact_table(samples_df, f"{tables_dir}/samples"),
        lambda: deliveries.create_device_table(devices_df, f"{tables_dir}/devices"),
    )
    refresh_aggregates(spark, tables_dir)


def merge_samples(spark: SparkSession, delivery_dir: str, tables_dir: str) -> None:
    """Upsert late-arriving, resent and corrected samples into the stored table."""
    table = deliveries.get_fact_table(spark, f"{tables_dir}/samples")
    deliveries.merge_samples(table, read_table(spark, delivery_dir, "sample_updates"))


def merge_devices(spark: SparkSession, delivery_dir: str, tables_dir: str) -> None:
    """Upsert new and changed devices into the stored table."""
    table = deliveries.get_device_table(spark, f"{tables_dir}/devices")
    deliveries.merge_devices(table, read_table(spark, delivery_dir, "device_updates"))


def refresh_aggregates(spark: SparkSession, tables_dir: str) -> None:
    """Recompute the stored dashboard aggregates for the days whose samples have changed."""
    fact_table = deliveries.get_fact_table(spark, f"{tables_dir}/samples")
    refreshed_days = refresh_changed_partitions(
        fact_table, get_aggregates_folder(tables_dir)
    )
    log.info("Recomputed the aggregates of %d days", len(refreshed_days))


def apply_delivery(
    spark: SparkSession,
    delivery_dir: str,
    tables_dir: str,
    retry_pause_seconds: float = 0.0,
) -> None:
    """Merge a delivery's samples and devices and refresh the aggregates, with one retry per task."""
    tasks = {
        "sample merge": lambda: merge_samples(spark, delivery_dir, tables_dir),
        "device merge": lambda: merge_devices(spark, delivery_dir, tables_dir),
        "aggregate refresh": lambda: refresh_aggregates(spark, tables_dir),
    }
    for name, task in tasks.items():
        retry_once(name, task, retry_pause_seconds)
