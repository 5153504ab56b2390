"""Named queries that run the device history analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from voltmere.battery import ageing, resampling, sessions, steps, strain, thinning
from voltmere.sources.tables import read_devices, read_samples, read_table


def battery_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's plugged-in and unplugged sessions, with duration and battery levels."""
    return sessions.build_charger_sessions(read_samples(spark, data_dir))


def brands_battery_endurance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute battery endurance per brand from each device's longest unplugged session."""
    return sessions.compute_brand_endurance(
        read_samples(spark, data_dir), read_devices(spark, data_dir)
    )


def low_battery_wait_for_charger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each low-battery episode with the time until the next plug-in and the charger type."""
    return sessions.find_low_battery_episodes(read_samples(spark, data_dir))


def reboots_and_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's reboot count, maximum uptime and equivalent full battery cycles."""
    return sessions.count_reboots_and_cycles(read_samples(spark, data_dir))


def drain_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the battery drain rate for each screen, radio and power saver setting."""
    return steps.compute_drain_by_setting(read_samples(spark, data_dir))


def drain_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drain rate and estimated battery life of each phone model."""
    return steps.compute_drain_by_model(
        read_samples(spark, data_dir), read_devices(spark, data_dir)
    )


def charge_speed_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute charging speed by charger type and battery level bin."""
    return steps.compute_charge_speed_curve(read_samples(spark, data_dir))


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability and mean time gap of each battery state transition."""
    return steps.compute_state_transitions(read_samples(spark, data_dir))


def flat_battery_shutdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each empty-battery shutdown that was followed by a restart, with its downtime."""
    return strain.find_flat_battery_shutdowns(read_samples(spark, data_dir))


def time_at_full_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of plugged-in time spent at 100%, by brand and charger type."""
    return strain.compute_time_at_full_charge(
        read_samples(spark, data_dir), read_devices(spark, data_dir)
    )


def time_weighted_level_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted mean battery level per day and state."""
    return resampling.compute_time_weighted_daily_level(read_samples(spark, data_dir))


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each device's readings hourly, forward-filling for up to six hours."""
    return resampling.resample_hourly(read_samples(spark, data_dir))


def thin_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each device's history to samples at least 15 minutes apart."""
    return thinning.thin(read_samples(spark, data_dir))


def battery_wear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly usage-adjusted drain trend for each device with long-term history."""
    return ageing.compute_wear_trend(read_table(spark, data_dir, "battery_history"))


def battery_survival_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Kaplan-Meier battery survival curve for each brand."""
    history = read_table(spark, data_dir, "battery_history")
    return ageing.compute_survival_by_brand(history, read_devices(spark, data_dir))
