"""Named queries that train and apply the models on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from voltmere.models import (
    anomalies,
    calibration,
    charging,
    drain,
    effects,
    forecast,
    habits,
    low_battery,
    temperature,
)
from voltmere.sources.tables import read_devices, read_samples

# Default train/test split: models train on data before this date and are evaluated on the rest.
HOLDOUT_START = date(2024, 3, 1)
FORECAST_START = date(2024, 3, 11)


def learn_battery_drain(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Return predicted and actual battery drain for each held-out unplugged step."""
    return drain.predict_drain(
        read_samples(spark, data_dir), read_devices(spark, data_dir), cutoff
    )


def learn_low_battery_before_evening(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Return each held-out sample's probability of low battery before 18:00 and its true label."""
    return low_battery.predict_low_before_evening(read_samples(spark, data_dir), cutoff)


def low_battery_calibration(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Return the low-battery model's calibration, precision and recall at each alert threshold."""
    predictions = learn_low_battery_before_evening(spark, data_dir, cutoff)
    return calibration.compute_calibration(predictions, "ran_low")


def learn_time_to_full(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Return predicted and actual minutes until 100% for each held-out charging sample."""
    return charging.predict_time_to_full(read_samples(spark, data_dir), cutoff)


def impute_missing_charger(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict the charger type for samples without a known charger and for held-out samples."""
    return charging.impute_charger(read_samples(spark, data_dir), cutoff)


def forecast_daily_level(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return a seven-day forecast of the mean level per battery state, alongside actual values."""
    return forecast.forecast_levels(read_samples(spark, data_dir), start)


def cluster_device_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices into four clusters by screen-on, unplugged, WiFi and low-battery share."""
    return habits.cluster_habits(read_samples(spark, data_dir))


def low_battery_risk_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of running low before being plugged in, per brand and level."""
    return low_battery.risk_by_level(
        read_samples(spark, data_dir), read_devices(spark, data_dir)
    )


def drain_effects_model_and_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of device model and OS version on battery drain."""
    return effects.drain_effects(
        read_samples(spark, data_dir), read_devices(spark, data_dir)
    )


def clipped_temperature_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device model's baseline battery temperature and hot and cold outlier counts."""
    samples = read_samples(spark, data_dir)
    devices = read_devices(spark, data_dir)
    return temperature.compute_clipped_baselines(samples, devices)


def score_battery_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank devices by how far voltage, temperature or drain deviate from their model's baseline."""
    return anomalies.score_batteries(
        read_samples(spark, data_dir), read_devices(spark, data_dir)
    )
