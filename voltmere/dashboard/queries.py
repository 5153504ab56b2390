"""Named queries that compute dashboard metrics from a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from voltmere import workspace
from voltmere.dashboard import cube, ranges, stored, tiles
from voltmere.dashboard.views import CHARGER_VIEW, DAILY_VIEWS, LEVEL_VIEW, DailyView
from voltmere.lake.rewrite import collect_distinct_dates, is_in_dates
from voltmere.operators.aggregates import union_with_label
from voltmere.operators.cleaning import clean_samples
from voltmere.operators.filters import filter_date_range
from voltmere.sources import storage
from voltmere.sources.parquet import materialize
from voltmere.sources.tables import read_samples, read_table, samples_sql


def battery_by_charger_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily record counts, device counts and mean level per charger and battery state."""
    return CHARGER_VIEW.register(spark, samples_sql(spark, data_dir))


def battery_level_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mean level, mean uptime, record counts and device counts per battery state."""
    return LEVEL_VIEW.register(spark, samples_sql(spark, data_dir))


def tile_state_by_charger(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the battery state distribution per charger, for the given or saved date ranges."""
    return tiles.state_by_charger(
        *_load_tile_input(spark, data_dir, CHARGER_VIEW, start, end)
    )


def tile_level_trend(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the daily mean level per battery state, for the given or saved date ranges."""
    return tiles.level_trend(*_load_tile_input(spark, data_dir, LEVEL_VIEW, start, end))


def reaggregate_views_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily charger view by month."""
    return tiles.roll_up_monthly_by_charger(
        CHARGER_VIEW.over(read_samples(spark, data_dir))
    )


def range_device_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact device counts and the mean and median level for each saved date range."""
    return ranges.compute_range_totals(
        read_samples(spark, data_dir), _read_filters(spark, data_dir)
    )


def approx_range_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily HLL sketches and use them to estimate distinct devices per saved date range."""
    sketches = ranges.build_daily_device_sketches(read_samples(spark, data_dir))
    stored_sketches = materialize(
        sketches, workspace.create_work_folder(spark, "device-sketches")
    )
    return ranges.estimate_range_totals(stored_sketches, _read_filters(spark, data_dir))


def dashboard_cube(
    spark: SparkSession, data_dir: str, destination: str = ""
) -> DataFrame:
    """Store totals for every combination of date, charger, battery state and network type.

    Overwrites any existing cube in ``destination``, which defaults to a new working folder.
    """
    totals = cube.build_totals_cube(read_samples(spark, data_dir))
    return materialize(
        totals, destination or workspace.create_work_folder(spark, "dashboard-cube")
    )


def refresh_daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both daily aggregates, refresh the updated dates and return the level aggregate."""
    samples = read_samples(spark, data_dir)
    updates = clean_samples(read_table(spark, data_dir, "sample_updates"))
    folder = workspace.create_work_folder(spark, "daily-aggregates")
    stored.store_aggregates(samples, folder)
    updated_dates = collect_distinct_dates(updates)
    stored.refresh_aggregates(samples.unionByName(updates), updated_dates, folder)
    return stored.read_aggregate(spark, folder, LEVEL_VIEW).withColumn(
        "refreshed", is_in_dates(updated_dates)
    )


def serve_dashboard_from_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both tiles per saved date range from stored aggregates, before and after a refresh."""
    samples = read_samples(spark, data_dir)
    updates = clean_samples(read_table(spark, data_dir, "sample_updates"))
    folder = workspace.create_work_folder(spark, "daily-aggregates")

    def build_tiles() -> DataFrame:
        aggregates = (
            stored.read_aggregate(spark, folder, view) for view in DAILY_VIEWS
        )
        return tiles.build_combined_tiles(*aggregates, _read_filters(spark, data_dir))

    stored.store_aggregates(samples, folder)
    initial_tiles = workspace.materialize(build_tiles(), "tiles")
    stored.refresh_aggregates(
        samples.unionByName(updates), collect_distinct_dates(updates), folder
    )
    return union_with_label(
        {"initial": initial_tiles, "refreshed": build_tiles()}, "phase"
    )


def _load_tile_input(
    spark: SparkSession,
    data_dir: str,
    view: DailyView,
    start: date | None,
    end: date | None,
) -> tuple[DataFrame, DataFrame | None]:
    """Return a view's rows, from stored aggregates if available, and the date filters to apply."""
    folder = stored.get_aggregates_folder(data_dir)
    if storage.exists(spark, folder):
        daily_df = stored.read_aggregate(spark, folder, view, start, end)
    else:
        daily_df = view.over(
            filter_date_range(read_samples(spark, data_dir), start, end)
        )
    return daily_df, None if start or end else _read_filters(spark, data_dir)


def _read_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_filters")
