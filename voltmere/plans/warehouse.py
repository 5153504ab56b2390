"""Warehouse job: publish processed files to the lake, then build tables and dashboard views."""

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmere.dashboard.views import DAILY_VIEWS
from voltmere.lake.publish import publish, require_unpublished, supersede
from voltmere.operators.aggregates import union_with_label, table_size
from voltmere.plans.transform import transform
from voltmere.sources import catalog
from voltmere.tasks import retry_once, run_concurrently

WAREHOUSE_OBJECTS = {
    "samples_external": "external",
    "devices_external": "external",
    "samples": "table",
    "devices": "table",
    **{view.name: "view" for view in DAILY_VIEWS},
}

_DAILY_COUNTS_SQL = """
    SELECT *
    FROM (SELECT date, count(*) AS lake_rows FROM samples_external GROUP BY date)
    FULL JOIN (
        SELECT date, count(*) AS warehouse_rows, count(DISTINCT id) AS distinct_ids
        FROM samples GROUP BY date
    ) USING (date)
    LEFT JOIN (
        SELECT date, sum(records) AS charger_records FROM v_battery_by_charger_daily GROUP BY date
    ) USING (date)
    LEFT JOIN (
        SELECT date, sum(records) AS level_records FROM v_battery_level_daily GROUP BY date
    ) USING (date)
"""


def build_samples(spark: SparkSession, lake_dir: str, database: str) -> None:
    """Create ``samples_external`` over the lake and rebuild ``samples``, partitioned by date."""
    catalog.create_external_table(
        spark, f"{database}.samples_external", f"{lake_dir}/samples"
    )
    rebuild_samples(spark, database)


def rebuild_samples(spark: SparkSession, database: str) -> None:
    """Overwrite ``samples`` from the current lake files. Dependent views reflect the new data."""
    lake_df = catalog.read_external_table(spark, f"{database}.samples_external")
    catalog.ctas_partitioned(lake_df, f"{database}.samples")


def build_devices(spark: SparkSession, lake_dir: str, database: str) -> None:
    """Create ``devices_external`` over the lake and rebuild ``devices``, clustered by brand."""
    external_table = f"{database}.devices_external"
    catalog.create_external_table(spark, external_table, f"{lake_dir}/devices")
    catalog.ctas_clustered(spark.table(external_table), f"{database}.devices")


def build_views(spark: SparkSession, database: str) -> None:
    """Create the dashboard views over the ``samples`` table."""
    for view in DAILY_VIEWS:
        catalog.create_view(
            spark, f"{database}.{view.name}", view.sql(f"{database}.samples")
        )


def refresh_warehouse(
    spark: SparkSession,
    processed_dir: str,
    lake_dir: str,
    database: str,
    retry_pause_seconds: float = 0,
) -> None:
    """Publish new processed files and rebuild everything in ``database`` from the lake.

    Each task is retried once on failure. Samples and devices are built concurrently, and a failure
    in one doesn't stop the other. Raises an error if the lake already contains the same samples
    under different file names.
    """
    require_unpublished(spark, processed_dir, lake_dir)
    run_task = partial(_attempt, spark, retry_pause_seconds)
    run_task(publish, processed_dir, lake_dir)
    _build_all(spark, lake_dir, database, run_task)


def raw_to_dashboard(
    spark: SparkSession,
    raw_dir: str,
    processed_dir: str,
    lake_dir: str,
    database: str,
    retry_pause_seconds: float = 0.0,
) -> None:
    """Transform the raw zone, replace the lake's contents, and rebuild the tables and views.

    Every task overwrites its output, so the job is idempotent. Failed tasks are retried once.
    The warehouse retains its previous data until the lake is fully written.
    """
    run_task = partial(_attempt, spark, retry_pause_seconds)
    run_task(transform, raw_dir, processed_dir)
    run_task(supersede, processed_dir, lake_dir)
    _build_all(spark, lake_dir, database, run_task)


def query_warehouse(spark: SparkSession, statement: str, database: str) -> DataFrame:
    """Run a SQL query against the current data in the warehouse's tables and views.

    Spark caches file listings, so the tables that ``statement`` depends on are refreshed first.
    Unqualified names are resolved through CTEs, leaving the session's current database unchanged.
    """
    tokens = set(re.findall(r"\w+", statement.lower()))
    referenced_objects = [name for name in WAREHOUSE_OBJECTS if name in tokens]
    for table in {
        "samples" if WAREHOUSE_OBJECTS[name] == "view" else name
        for name in referenced_objects
    }:
        spark.catalog.refreshTable(f"{database}.{table}")
    ctes = ", ".join(
        f"{name} AS (SELECT * FROM {database}.{name})" for name in referenced_objects
    )
    query = statement.rstrip("; \n")
    return spark.sql(f"WITH {ctes} (\n{query}\n)" if referenced_objects else query)


def describe_warehouse(spark: SparkSession, database: str) -> DataFrame:
    """Return the type, row count and column count of each object that the job maintains."""
    sizes = {
        name: table_size(spark.table(f"{database}.{name}")).select(
            F.lit(kind).alias("kind"), "*"
        )
        for name, kind in WAREHOUSE_OBJECTS.items()
    }
    return union_with_label(sizes, "object_name")


def daily_counts(spark: SparkSession, database: str) -> DataFrame:
    """Return daily record counts for reconciling the lake, the warehouse and the views."""
    return query_warehouse(spark, _DAILY_COUNTS_SQL, database).fillna(0)


def _attempt(
    spark: SparkSession, pause_seconds: float, task: Callable, *arguments: str
) -> None:
    retry_once(task.__name__, lambda: task(spark, *arguments), pause_seconds)


def _build_all(
    spark: SparkSession, lake_dir: str, database: str, run_task: Callable
) -> None:
    def build_samples_and_views() -> None:
        run_task(build_samples, lake_dir, database)
        run_task(build_views, database)

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    run_concurrently(
        spark,
        build_samples_and_views,
        lambda: run_task(build_devices, lake_dir, database),
    )
