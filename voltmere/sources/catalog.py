"""Named tables and views in the Spark catalog."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmere.schema import DEVICE_CLUSTER_KEYS, REQUIRED_KEYS, SAMPLE_CLUSTER_KEYS
from voltmere.sources import storage
from voltmere.sources.parquet import (
    repartition_for_write,
    cluster_by_keys,
    build_overwrite_writer,
    require_parquet_files,
)
from voltmere.sources.tables import PARQUET_GLOB

# Column names and types of the narrow sample table.
NARROW_SAMPLE_TYPES = {
    "timestamp": "timestamp_ntz",
    "device_id": "string",
    "battery_state": "string",
    "charger": "string",
    "battery_level": "double",
    "cpu_usage": "double",
    "memory_free": "double",
    "memory_used": "double",
}


def create_external_table(spark: SparkSession, table_name: str, folder: str) -> None:
    """Create or replace an external Parquet table over ``folder`` without modifying its files."""
    require_parquet_files(spark, folder)
    if spark.catalog.tableExists(table_name):
        if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{table_name} isn't an external table; replacing it could delete data"
            )
        spark.sql(f"DROP TABLE {table_name}")
    location = storage.qualify_path(spark, folder)
    spark.catalog.createTable(
        table_name, location, "parquet", pathGlobFilter=PARQUET_GLOB
    )


def read_external_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Refresh an external table's cached file listing and return the table."""
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)


def ctas_partitioned(
    df: DataFrame,
    table_name: str,
    partition_column: str = "date",
    cluster_keys: Sequence[str] = SAMPLE_CLUSTER_KEYS,
) -> None:
    """Create or replace a table partitioned by ``partition_column``, sorted by ``cluster_keys``."""
    writer = build_overwrite_writer(
        repartition_for_write(df, partition_column, cluster_keys)
    ).partitionBy(partition_column)
    writer.saveAsTable(
        table_name, "parquet", path=_get_table_location(df.sparkSession, table_name)
    )


def ctas_clustered(
    df: DataFrame, table_name: str, cluster_keys: Sequence[str] = DEVICE_CLUSTER_KEYS
) -> None:
    """Create or replace an unpartitioned table sorted by ``cluster_keys``."""
    writer = build_overwrite_writer(cluster_by_keys(df, cluster_keys))
    writer.saveAsTable(
        table_name, "parquet", path=_get_table_location(df.sparkSession, table_name)
    )


def write_range_partitioned_table(
    samples: DataFrame,
    table_name: str,
    column_types: Mapping[str, str] = NARROW_SAMPLE_TYPES,
    granularity: str = "month",
) -> None:
    """Overwrite a table with samples cast to ``column_types``, partitioned by time.

    The partition column ``range_start`` is the timestamp truncated to ``granularity``. Parquet
    tables can't enforce NOT NULL, so a null required key fails the load before anything is written.
    """
    if not samples.filter(
        " OR ".join(f"{key} IS NULL" for key in REQUIRED_KEYS)
    ).isEmpty():
        raise ValueError(
            f"Load of {table_name} refused: {' and '.join(REQUIRED_KEYS)} are required"
        )
    typed_df = samples.select(
        *(F.col(column).cast(data_type) for column, data_type in column_types.items())
    )
    output_df = typed_df.withColumn("range_start", F.trunc("timestamp", granularity))
    ctas_partitioned(output_df, table_name, "range_start", ["timestamp"])


def create_view(
    spark: SparkSession, view_name: str, query: str, temporary: bool = False
) -> None:
    """Create or replace a view. It isn't materialized, so it always reflects its source tables."""
    spark.sql(
        f"CREATE OR REPLACE {'TEMPORARY ' if temporary else ''}VIEW {view_name} AS {query}"
    )


def run_sql_with_views(
    spark: SparkSession, statement: str, **tables: DataFrame
) -> DataFrame:
    """Run ``statement`` with each keyword argument registered as a temporary view of that name.

    The views exist only while the statement is analysed. Stored tables with the same names are
    unaffected, and any shadowed temporary views are restored afterwards.
    """
    catalog = spark.catalog
    shadowed_views = {
        name: spark.table(name)
        for name in tables
        if catalog.tableExists(name) and catalog.getTable(name).isTemporary
    }
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return spark.sql(statement)
    finally:
        for name in tables:
            catalog.dropTempView(name)
        for name, view in shadowed_views.items():
            view.createTempView(name)


def _get_table_location(spark: SparkSession, table_name: str) -> str:
    """Return the table's default location under its database directory.

    Passing the location explicitly lets a rerun overwrite files left by an interrupted run, which
    Spark refuses to do for a managed table.
    """
    database, _, table = table_name.rpartition(".")
    location = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return f"{location}/{table}"
