"""Detect devices whose battery metrics are anomalous for their device model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmere.battery.steps import drain_steps
from voltmere.functions.conditions import valid_level
from voltmere.functions.numbers import approx_median
from voltmere.functions.sensors import temperature_celsius, voltage_millivolts
from voltmere.models.learning import cpu_load, indicator
from voltmere.operators.joins import join_summary, device_label
from voltmere.operators.ordering import rank_descending
from voltmere.schema import CHARGERS
from voltmere.workspace import materialize

# Reading count at which a device's mean gets a shrinkage weight of 0.5.
PRIOR_READINGS = 10
# Device count at which a model's baseline weights its own median and the fleet median equally.
PRIOR_PEERS = 5
# Minimum robust z-score for a device to be flagged as suspect.
ANOMALY_THRESHOLD = 3.5

# Maps each symptom to its metric and adverse direction: 1 for high values, -1 for low values.
SYMPTOMS = {
    "low_voltage": ("voltage", -1),
    "runs_hot": ("temperature", 1),
    "drains_fast": ("drain", 1),
}

_MEASURES = [metric for metric, _ in SYMPTOMS.values()]
_SENSORS = ("voltage", "temperature")
# The median absolute deviation of a normal distribution, in standard deviations.
_MAD_IN_SIGMAS = 0.6745
_SCORE_BLOCKS_PER_SIGMA = 100


def score_batteries(samples: DataFrame, devices: DataFrame) -> DataFrame:
    """Rank every device that has samples by its battery anomaly score.

    Voltage, temperature and drain are first adjusted for charger, battery level and usage, so that
    heavy use isn't mistaken for a fault. Each metric is then compared with the device model's
    baseline as a robust z-score (``<metric>_z``). ``anomaly_score`` is the largest z-score in the
    adverse direction, and ``symptom`` identifies it. A null z-score counts as 0.
    """
    profiles = materialize(
        _device_profiles(samples).join(
            device_label(devices, "model"), "device_id", "left"
        ),
        "battery-profiles",
    )
    symptom_scores = (
        _anomaly_struct(name, sign * F.col(f"{m}_z"))
        for name, (m, sign) in SYMPTOMS.items()
    )
    score = F.col("anomaly_score")
    scored = (
        _compute_robust_z_scores(profiles)
        .withColumn("worst", F.greatest(*symptom_scores))
        .select("*", "worst.*")
        .drop("worst")
        .withColumn("suspect", score >= ANOMALY_THRESHOLD)
    )
    return rank_descending(
        scored, score, block=F.floor(F.asinh(score) * _SCORE_BLOCKS_PER_SIGMA)
    )


def _anomaly_struct(symptom: str, score: Column) -> Column:
    score_or_zero = F.coalesce(score, F.lit(0.0))
    symptom_or_null = F.when(score.isNotNull(), symptom)
    return F.struct(
        score_or_zero.alias("anomaly_score"), symptom_or_null.alias("symptom")
    )


def _shrinkage_weight(count_col: str, prior_count: int) -> Column:
    """Return a shrinkage weight that discounts noisy estimates based on few observations."""
    return F.col(count_col) / (F.col(count_col) + prior_count)


def _medians(suffix: str) -> list[Column]:
    return [
        approx_median(F.col(metric)).alias(f"{metric}_{suffix}") for metric in _MEASURES
    ]


def _compute_robust_z_scores(profiles: DataFrame) -> DataFrame:
    """Compute each device's robust z-score per metric, relative to its model's baseline."""
    peer_counts = (F.count(metric).alias(f"{metric}_peers") for metric in _MEASURES)
    model_medians = profiles.groupBy("model").agg(*peer_counts, *_medians("norm"))
    fleet_medians = profiles.agg(*_medians("norm")).first()

    def weighted_deviation(metric: str) -> Column:
        fleet_median = F.lit(fleet_medians[f"{metric}_norm"])
        offset = _shrinkage_weight(f"{metric}_peers", PRIOR_PEERS) * (
            F.col(f"{metric}_norm") - fleet_median
        )
        deviation = F.col(metric) - fleet_median - F.coalesce(offset, F.lit(0.0))
        return (
            _shrinkage_weight(f"{metric}_readings", PRIOR_READINGS) * deviation
        ).alias(metric)

    device_cols = [
        "device_id",
        "model",
        *(f"{metric}_readings" for metric in _MEASURES),
    ]
    joined = join_summary(profiles, model_medians, ["model"])
    # Approximate medians are nondeterministic, so materialize to keep later steps consistent.
    deviations = materialize(
        joined.select(*device_cols, *map(weighted_deviation, _MEASURES)),
        "battery-excesses",
    )
    abs_deviations = deviations.select(
        *(F.abs(metric).alias(metric) for metric in _MEASURES)
    )
    mads = abs_deviations.agg(*_medians("spread")).first()

    def z_score(metric: str) -> Column:
        mad = F.lit(mads[f"{metric}_spread"])
        return F.try_divide(F.col(metric) * _MAD_IN_SIGMAS, mad).alias(f"{metric}_z")

    return deviations.select(*device_cols, *map(z_score, _MEASURES))


def _device_profiles(samples: DataFrame) -> DataFrame:
    """Return mean voltage, temperature and drain per device, adjusted for fleet-wide trends."""
    profiles = _sensor_profiles(samples).join(
        _drain_profiles(samples), "device_id", "left"
    )
    return profiles.fillna(0, ["drain_readings"])


def _sensor_profiles(samples: DataFrame) -> DataFrame:
    """Return mean voltage and temperature residuals per device, using all readings.

    For each charger type, voltage is regressed on battery level and temperature on CPU load.
    """
    readings = samples.select(
        "device_id",
        F.when(F.col("charger").isin(*CHARGERS), F.col("charger"))
        .otherwise("")
        .alias("charger"),
        voltage_millivolts().alias("voltage"),
        valid_level().alias("voltage_cause"),
        temperature_celsius().alias("temperature"),
        cpu_load().alias("temperature_cause"),
    )

    def fit_trend(sensor: str) -> Column:
        coefficients = (
            agg_fn(sensor, f"{sensor}_cause")
            for agg_fn in (F.regr_intercept, F.regr_slope)
        )
        return F.array(F.avg(sensor), *coefficients).alias(f"{sensor}_trend")

    def mean_residual(sensor: str) -> Column:
        mean, intercept, slope = (F.col(f"{sensor}_trend")[i] for i in range(3))
        expected = F.coalesce(intercept + slope * F.col(f"{sensor}_cause"), mean)
        return F.avg(F.col(sensor) - expected).alias(sensor)

    # Small enough to broadcast: one row per documented charger type, plus one for all others.
    trends = F.broadcast(readings.groupBy("charger").agg(*map(fit_trend, _SENSORS)))
    counts = (F.count(sensor).alias(f"{sensor}_readings") for sensor in _SENSORS)
    by_device = readings.join(trends, "charger").groupBy("device_id")
    return by_device.agg(*map(mean_residual, _SENSORS), *counts)


def _drain_profiles(samples: DataFrame) -> DataFrame:
    """Return each device's drain over unplugged steps, adjusted for its share of screen-on time."""
    hours = F.col("hours")
    means = materialize(
        drain_steps(samples, ["screen_on"])
        .groupBy("device_id")
        .agg(
            F.count("*").alias("drain_readings"),
            # Battery wear has a multiplicative effect on drain, so compare on a log-like scale.
            F.asinh(F.sum("level_drop") / F.sum(hours)).alias("drain"),
            (F.sum(hours * indicator(F.col("screen_on"))) / F.sum(hours)).alias(
                "screen_share"
            ),
        ),
        "drain-means",
    )
    slope = means.agg(F.regr_slope("drain", "screen_share")).first()[0] or 0.0
    adjusted_drain = F.col("drain") - slope * F.col("screen_share")
    return means.select("device_id", "drain_readings", adjusted_drain.alias("drain"))
