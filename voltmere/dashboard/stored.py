"""The daily views kept as tables, so that a tile reads a few rows instead of the samples."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from voltmere.dashboard import tiles
from voltmere.dashboard.views import DAILY_VIEWS, DailyView
from voltmere.lake.compaction import get_partition_file_stats
from voltmere.lake.rewrite import StoredTable, collect_distinct_dates, filter_by_dates
from voltmere.sources import storage
from voltmere.sources.files import list_file_names
from voltmere.sources.parquet import read_with_schema, build_overwrite_writer
from voltmere.sources.tables import (
    create_metadata_df,
    create_empty_samples,
    require_no_pending_rewrites,
)
from voltmere.tasks import run_concurrently
from voltmere.workspace import materialize

_DIGESTS_FOLDER = "fact_digests"


def get_table_folder(folder: str, view: DailyView) -> str:
    """Return the path of the materialized table for ``view``."""
    return f"{folder}/{view.table_name}"


def get_aggregates_folder(tables_dir: str) -> str:
    """Return the path of the stored aggregates under ``tables_dir``."""
    return f"{tables_dir}/aggregates"


def read_aggregate(
    spark: SparkSession,
    folder: str,
    view: DailyView,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Read the stored ``view`` from ``start`` to ``end``, listing only those partitions' files."""
    table_path = get_table_folder(folder, view)
    require_no_pending_rewrites(spark, table_path)
    min_partition = f"date={start or date.min}"
    max_partition = f"date={end or date.max}"
    partitions = [
        name
        for name in storage.list_folder(spark, table_path)
        if min_partition <= name <= max_partition
    ]
    if not partitions:
        return create_metadata_df(spark, [], view.schema)
    reader = spark.read.schema(view.schema).option("basePath", table_path)
    df = reader.parquet(*(f"{table_path}/{partition}" for partition in partitions))
    return df.select("date", *df.columns[:-1])


def serve_tiles(
    spark: SparkSession, folder: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Build both tiles from stored aggregates for ``start`` to ``end``. None means unbounded."""
    return tiles.build_combined_tiles(
        *(read_aggregate(spark, folder, view, start, end) for view in DAILY_VIEWS)
    )


def store_aggregates(samples: DataFrame, folder: str) -> None:
    """Compute both daily aggregates from ``samples`` and overwrite their tables."""

    def store_view(view: DailyView) -> None:
        _get_aggregate_table(samples.sparkSession, folder, view).create(
            view.over(samples)
        )

    run_concurrently(
        samples.sparkSession, *(partial(store_view, view) for view in DAILY_VIEWS)
    )


def refresh_aggregates(samples: DataFrame, dates: Sequence[date], folder: str) -> None:
    """Recompute the partitions for ``dates`` after their facts change, leaving others untouched.

    Distinct counts are not additive, so each date is fully recomputed from ``samples``. This also
    makes the refresh idempotent. Aggregates are deleted for dates that no longer have samples.
    """

    def refresh_view(view: DailyView) -> None:
        table = _get_aggregate_table(samples.sparkSession, folder, view)
        table.recover()
        table.rewrite(view.over(filter_by_dates(samples, dates)), dates)

    if dates:
        run_concurrently(
            samples.sparkSession, *(partial(refresh_view, view) for view in DAILY_VIEWS)
        )


def refresh_changed_partitions(fact_table: StoredTable, folder: str) -> list[date]:
    """Refresh aggregates for fact partitions changed since the last call and return their dates.

    Every write generates new file names, so a digest of a partition's file names detects changes.
    The digests are saved last, so the next call redoes any work an interrupted one left unfinished.
    """
    spark = fact_table.spark
    digests_path = f"{folder}/{_DIGESTS_FOLDER}"
    fact_table.recover()
    digests = materialize(
        get_partition_file_stats(spark, fact_table.folder).select("date", "digest"),
        "digests",
    )
    samples = create_empty_samples(spark) if digests.isEmpty() else fact_table.read()
    if list_file_names(spark, digests_path):
        previous_digests = read_with_schema(spark, digests_path, digests.schema)
        changed_dates = collect_distinct_dates(
            digests.subtract(previous_digests).union(previous_digests.subtract(digests))
        )
        refresh_aggregates(samples, changed_dates, folder)
    else:
        changed_dates = collect_distinct_dates(digests)
        store_aggregates(samples, folder)
    # There is only one row per date, so use a single file to make the write atomic.
    build_overwrite_writer(digests.coalesce(1)).parquet(digests_path)
    return changed_dates


def _get_aggregate_table(
    spark: SparkSession, folder: str, view: DailyView
) -> StoredTable:
    return StoredTable(spark, get_table_folder(folder, view), cluster_keys=())
