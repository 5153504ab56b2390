"""Fleet analytics queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from voltmere.fleet import brands, panel, usage
from voltmere.operators.cleaning import require_keys
from voltmere.sources.tables import read_devices, read_raw_samples, read_samples


def brands_low_battery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three brands by devices on battery at 15% or less before 18:00."""
    return brands.get_top_low_battery_brands(
        read_samples(spark, data_dir), read_devices(spark, data_dir)
    )


def brands_long_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three brands by devices on battery with more than a day of uptime."""
    return brands.get_top_uptime_brands(
        read_samples(spark, data_dir), read_devices(spark, data_dir)
    )


def brand_low_battery_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's share of low-battery devices before 18:00, to control for brand size."""
    return brands.compute_low_battery_rates(
        read_samples(spark, data_dir), read_devices(spark, data_dir)
    )


def brands_low_battery_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three brands per country by low-battery devices before 18:00 local time."""
    samples = read_samples(spark, data_dir)
    devices = read_devices(spark, data_dir)
    return brands.get_top_low_battery_brands_by_country(samples, devices)


def weekly_charging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plugged-in and low-battery rates by weekday and hour."""
    return usage.compute_weekly_profile(read_samples(spark, data_dir))


def resource_use_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CPU, memory, storage and network usage by device model."""
    return usage.compute_resource_usage(
        read_samples(spark, data_dir), read_devices(spark, data_dir)
    )


def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of the main raw readings by charger type."""
    return usage.compute_correlations_by_charger(
        require_keys(read_raw_samples(spark, data_dir))
    )


def rolling_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 1-, 7- and 28-day active device counts and new device counts by date."""
    return panel.count_rolling_active_devices(read_samples(spark, data_dir))


def device_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention of devices, grouped into cohorts by their first sample's week."""
    return panel.compute_cohort_retention(read_samples(spark, data_dir))
