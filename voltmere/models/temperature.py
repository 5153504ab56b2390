"""Estimate each device model's baseline battery temperature by sigma clipping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmere.functions.numbers import is_finite
from voltmere.operators.aggregates import count_by
from voltmere.operators.joins import device_labels
from voltmere.operators.skew import join_salted
from voltmere.workspace import materialize

CLIP_SIGMAS = 3.0
MAX_PASSES = 10

# Widen the bounds slightly so floating-point error doesn't clip a value exactly on the boundary.
_ROUNDING_MARGIN = 1 + 1e-11


def compute_clipped_baselines(
    samples: DataFrame,
    devices: DataFrame,
    sigmas: float = CLIP_SIGMAS,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Compute the sigma-clipped temperature mean and standard deviation per device model.

    Each pass permanently drops values more than ``sigmas`` standard deviations from the mean of the
    remaining inliers. The passes run over a temperature histogram, so the samples are read once.
    The inliers always form an interval, so a pass only has to narrow each model's bounds.
    """
    readings = samples.filter(is_finite(F.col("temperature")))
    labelled = join_salted(readings, device_labels(devices, "model"), ["device_id"])
    histogram = materialize(
        count_by(labelled, ["model", "temperature"]), "temperatures"
    )
    bound_exprs = [
        F.min("temperature").alias("low"),
        F.max("temperature").alias("high"),
    ]
    bounds = materialize(histogram.groupBy("model").agg(*bound_exprs), "baselines")
    mean = F.col("mean_temperature")
    max_deviation = sigmas * _ROUNDING_MARGIN * F.col("std_temperature")
    for _ in range(max_passes + 1):
        summary = materialize(
            _compute_clipped_stats(histogram.join(bounds, "model")), "baselines"
        )
        if summary.filter(
            (F.col("low") < mean - max_deviation)
            | (F.col("high") > mean + max_deviation)
        ).isEmpty():
            break
        bounds = summary.select(
            "model",
            F.greatest("low", mean - max_deviation).alias("low"),
            F.least("high", mean + max_deviation).alias("high"),
        )
    return summary.drop("low", "high")


def _compute_clipped_stats(histogram_with_bounds: DataFrame) -> DataFrame:
    """Compute each model's statistics within its current bounds, including the inlier min and max.

    The per-model tables are materialized so that Spark can broadcast them or split a skewed join.
    """
    value = F.col("temperature")
    low = F.col("low")
    high = F.col("high")
    is_inlier = value.between(low, high)

    def count_readings(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("records")).otherwise(0))

    def inlier_mean(expr: Column) -> Column:
        return F.sum(F.when(is_inlier, expr * F.col("records"))) / count_readings(
            is_inlier
        )

    means = histogram_with_bounds.groupBy("model").agg(inlier_mean(value).alias("mean"))
    return (
        histogram_with_bounds.join(materialize(means, "baselines"), "model")
        .groupBy("model")
        .agg(
            F.sum("records").alias("readings"),
            count_readings(is_inlier).alias("kept_readings"),
            F.max("mean").alias("mean_temperature"),
            F.sqrt(inlier_mean((value - F.col("mean")) ** 2)).alias("std_temperature"),
            count_readings(value > high).alias("hot_readings"),
            count_readings(value < low).alias("cold_readings"),
            F.min(F.when(is_inlier, value)).alias("low"),
            F.max(F.when(is_inlier, value)).alias("high"),
        )
    )
