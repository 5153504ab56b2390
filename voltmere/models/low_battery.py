"""Low-battery risk models: a same-day classifier and a Markov chain over battery levels."""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmere.battery.steps import compute_level_steps
from voltmere.functions.conditions import (
    EVENING_HOUR,
    LOW_LEVEL,
    is_on_battery,
    is_unplugged,
)
from voltmere.models.learning import LinearClassifier, indicator, round_to_multiple
from voltmere.operators.aggregates import sum_columns
from voltmere.operators.joins import join_summary, device_labels
from voltmere.workspace import materialize

RISK_HORIZON_STEPS = 30

# Absorbing states of the Markov chain, encoded as levels that no transition starts from.
_PLUGGED_IN = 0
_RAN_LOW = 1


def daytime_cases(samples: DataFrame) -> DataFrame:
    """Label daytime samples above ``LOW_LEVEL`` with whether the device ``ran_low`` by evening."""
    level = F.col("battery_level")
    daytime = samples.where(is_on_battery() & (F.col("hour") < EVENING_HOUR))
    last_low_times = (
        daytime.where(level <= LOW_LEVEL)
        .groupBy("device_id", "date")
        .agg(F.max("timestamp").alias("last_low"))
    )
    above_threshold = daytime.where((level > LOW_LEVEL) & (level <= 100)).select(
        "id",
        "device_id",
        "date",
        "timestamp",
        level,
        "screen_on",
        "power_saver_enabled",
    )
    ran_low = F.coalesce(F.col("last_low") > F.col("timestamp"), F.lit(False))
    joined = join_summary(above_threshold, last_low_times, ["device_id", "date"])
    return joined.select(*above_threshold.columns, ran_low.alias("ran_low")).distinct()


def predict_low_before_evening(samples: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability of low battery by evening for each sample above ``LOW_LEVEL``.

    The model trains on the days before ``cutoff`` and scores the remaining days, using only
    features of the sample itself. ``ran_low`` is the ground-truth label.
    """
    examples = materialize(daytime_cases(samples), "daytime-cases")
    features = _low_battery_features()
    model = LinearClassifier.fit(
        examples.where(F.col("date") < cutoff), F.col("ran_low"), features
    )
    return examples.where(F.col("date") >= cutoff).select(
        "id", "device_id", "ran_low", model.probability(features).alias("probability")
    )


def risk_by_level(
    samples: DataFrame, devices: DataFrame, horizon_steps: int = RISK_HORIZON_STEPS
) -> DataFrame:
    """Estimate the low-battery risk for each brand and battery level.

    Risk is the probability of running low within ``horizon_steps``, before being plugged in. Spark
    counts each brand's transitions between integer levels. The transition matrix is at most
    101 x 101, so each brand's Markov chain is iterated in a single task.
    """
    next_level = F.col("next_battery_level")
    next_state = (
        F.when(next_level <= LOW_LEVEL, _RAN_LOW)
        .when(is_unplugged("next_charger"), F.ceil(next_level))
        .otherwise(_PLUGGED_IN)
    )
    transitions = (
        compute_level_steps(samples)
        .where(is_unplugged() & (F.col("battery_level") > LOW_LEVEL))
        .groupBy(
            "device_id",
            F.ceil("battery_level").alias("level"),
            next_state.alias("outcome"),
        )
        .agg(F.count("*").alias("records"))
        .join(device_labels(devices, "brand"), "device_id")
        .groupBy("brand", "level", "outcome")
        .agg(*sum_columns("records"))
    )

    def iterate_chain(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((101, 101), dtype=np.int64)
        counts[pdf["level"], pdf["outcome"]] = pdf["records"]
        levels = np.unique(pdf["level"])
        step_counts = counts[levels].sum(axis=1)
        risk = np.zeros(101)
        risk[_RAN_LOW] = 1.0
        for _ in range(horizon_steps):
            risk[levels] = counts[levels] @ risk / step_counts
        return pd.DataFrame(
            {
                "brand": key[0],
                "level": levels,
                "step_count": step_counts,
                "risk": risk[levels],
            }
        )

    schema = "brand string, level int, step_count bigint, risk double"
    return transitions.groupBy("brand").applyInPandas(iterate_chain, schema)


def _low_battery_features() -> list[Column]:
    """Return features for the margin above ``LOW_LEVEL``, hours until evening and device usage."""
    margin = round_to_multiple(F.col("battery_level") - LOW_LEVEL, 2) + 1
    time_of_day = F.hour("timestamp") + F.minute("timestamp") / 60
    hours_left = round_to_multiple(EVENING_HOUR - time_of_day, 0.5) + 0.25
    return [
        margin,
        hours_left,
        F.log(margin),
        F.log(hours_left),
        F.log(margin) * F.log(hours_left),
        indicator(F.col("screen_on")),
        indicator(F.col("power_saver_enabled")),
    ]
