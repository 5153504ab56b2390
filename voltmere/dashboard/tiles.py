"""Dashboard tile queries. They read only the daily views, never the samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmere.operators.aggregates import reaggregate, share_within
from voltmere.operators.joins import join_date_ranges
from voltmere.operators.ordering import sort_by


def state_by_charger(
    charger_daily: DataFrame, filters: DataFrame | None = None
) -> DataFrame:
    """Return stacked bar chart data: records by charger and battery state, per date filter."""
    filtered_df, group_keys = _apply_date_filters(charger_daily, filters, "charger")
    grouped = filtered_df.groupBy(*group_keys, "battery_state")
    return share_within(
        grouped.agg(F.sum("records").alias("records")), group_keys, "records"
    )


def level_trend(level_daily: DataFrame, filters: DataFrame | None = None) -> DataFrame:
    """Return sorted line chart data: the daily mean level by battery state, per date filter."""
    filtered_df, sort_keys = _apply_date_filters(
        level_daily, filters, "date", "battery_state"
    )
    return sort_by(
        filtered_df.select(*sort_keys, "avg_battery_level", "unique_devices"), sort_keys
    )


def build_combined_tiles(
    charger_daily: DataFrame, level_daily: DataFrame, filters: DataFrame | None = None
) -> DataFrame:
    """Union both tiles into one DataFrame. Columns that don't apply to a ``tile`` are null."""
    charger_tile = state_by_charger(charger_daily, filters).withColumn(
        "tile", F.lit("state_by_charger")
    )
    trend_tile = level_trend(level_daily, filters).withColumn(
        "tile", F.lit("level_trend")
    )
    combined_df = charger_tile.unionByName(trend_tile, allowMissingColumns=True)
    keys = [
        name for name in ("filter_id", "tile", "date") if name in combined_df.columns
    ]
    return combined_df.select(*keys, *combined_df.drop(*keys).columns)


def roll_up_monthly_by_charger(charger_daily: DataFrame) -> DataFrame:
    """Roll up the charger view by month, counting device-days and weighting each day equally."""
    monthly_df = reaggregate(
        charger_daily.withColumn("month_start", F.trunc("date", "month")),
        ["month_start", "charger", "battery_state"],
        sums=["records", "unique_devices"],
        means=["avg_battery_level"],
    )
    return monthly_df.withColumnsRenamed(
        {
            "groups": "days",
            "unique_devices": "device_days",
            "avg_battery_level": "mean_daily_level",
        }
    )


def _apply_date_filters(
    daily_df: DataFrame, filters: DataFrame | None, *keys: str
) -> tuple[DataFrame, list]:
    """Join rows to the date filters, if any, and return the result with its key columns."""
    if filters is None:
        return daily_df, list(keys)
    return join_date_ranges(daily_df, filters), ["filter_id", *keys]
