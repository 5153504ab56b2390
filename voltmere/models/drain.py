"""Predict battery drain while a device is unplugged."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmere.battery.steps import drain_steps
from voltmere.functions.clock import timestamp_ntz_literal
from voltmere.functions.conditions import is_on_wifi
from voltmere.models.learning import (
    cpu_load,
    feature_vector,
    indicator,
    effective_brightness,
    weighted_sum,
)
from voltmere.operators.aggregates import sum_columns
from voltmere.operators.joins import join_summary, device_label
from voltmere.workspace import materialize

FLAG_COLUMNS = (
    "screen_on",
    "bluetooth_enabled",
    "location_enabled",
    "power_saver_enabled",
)
# Prior strength: a device or device model needs about this many percentage points of drain before
# its own data outweighs the prior.
PRIOR_POINTS = 30.0

_INPUT_COLUMNS = (*FLAG_COLUMNS, "cpu_usage", "screen_brightness", "network_type")


def predict_drain(samples: DataFrame, devices: DataFrame, cutoff: date) -> DataFrame:
    """Train on steps that end before ``cutoff`` and predict drain for steps starting from then on.

    A linear regression estimates hourly drain from screen, CPU and radio features. The estimate is
    then scaled by the actual-to-expected drain ratio of the device and its model in training.
    """
    steps = materialize(
        drain_steps(samples, _INPUT_COLUMNS).select(
            "id",
            "device_id",
            "timestamp",
            "next_timestamp",
            "hours",
            "level_drop",
            *_INPUT_COLUMNS
        ),
        "drain-steps",
    )
    training = steps.filter(F.col("next_timestamp") < timestamp_ntz_literal(cutoff))
    features = [F.col("hours") * feature for feature in _power_features()]
    expected = F.greatest(
        weighted_sum(_fit_least_squares(training, features), features), F.lit(0.0)
    )
    factors = _fit_device_factors(training.withColumn("expected", expected), devices)
    holdout = steps.filter(F.col("timestamp") >= timestamp_ntz_literal(cutoff))
    return join_summary(holdout, factors, ["device_id"]).select(
        "id",
        "device_id",
        "hours",
        F.col("level_drop").alias("actual_drop"),
        (expected * F.coalesce("factor", F.lit(1.0))).alias("predicted_drop"),
    )


def _power_features() -> list[Column]:
    """Return the power consumption features, measured at the start of each step."""
    return [
        F.lit(1.0),
        cpu_load(),
        effective_brightness(),
        *(indicator(F.col(flag)) for flag in FLAG_COLUMNS),
        indicator(F.col("power_saver_enabled") & F.col("screen_on")),
        indicator(is_on_wifi()),
        indicator(F.col("network_type") == "Mobile"),
    ]


def _fit_least_squares(training: DataFrame, features: list[Column]) -> list[float]:
    """Fit least-squares coefficients for ``level_drop`` in a single pass over the steps."""
    if training.filter(F.col("level_drop") != 0).isEmpty():
        return [0.0] * len(features)
    labelled = training.select(
        feature_vector(features), F.col("level_drop").alias("label")
    )
    # An all-zero row leaves the coefficients unchanged, but lets MLlib fit training data in which
    # the label is constant.
    zero_row = training.sparkSession.range(1).select(
        feature_vector([F.lit(0.0)] * len(features)), F.lit(0.0)
    )
    regression = LinearRegression(solver="normal", fitIntercept=False, regParam=1e-6)
    return regression.fit(labelled.union(zero_row)).coefficients.toArray().tolist()


def _fit_device_factors(training: DataFrame, devices: DataFrame) -> DataFrame:
    """Estimate each device's actual-to-expected drain ratio with hierarchical shrinkage.

    Each device's ratio is shrunk toward its model's ratio, which is in turn shrunk toward 1.
    """

    def shrink_toward(prior: Column) -> Column:
        return (F.col("level_drop") + PRIOR_POINTS * prior) / (
            F.col("expected") + PRIOR_POINTS
        )

    per_device = (
        training.groupBy("device_id")
        .agg(*sum_columns("level_drop", "expected"))
        .join(device_label(devices, "model"), "device_id", "full")
        .fillna(0.0, ["level_drop", "expected"])
    )
    per_model = (
        per_device.groupBy("model")
        .agg(*sum_columns("level_drop", "expected"))
        .select("model", shrink_toward(F.lit(1.0)).alias("model_factor"))
    )
    return join_summary(per_device, per_model, ["model"]).select(
        "device_id",
        shrink_toward(F.coalesce("model_factor", F.lit(1.0))).alias("factor"),
    )
