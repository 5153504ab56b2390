"""Short-term forecast of the dashboard's battery level trend."""

from datetime import date, timedelta
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmere.functions.conditions import has_valid_level
from voltmere.schema import BATTERY_STATES
from voltmere.workspace import ship_library

# Trend damping factor: each day's increment is this fraction of the previous day's.
DAMPING = 0.95
# Number of most recent days used to backtest the candidate models.
BACKTEST_DAYS = 28

_EPOCH = date(1970, 1, 1)


class Model(NamedTuple):
    """Exponentially weighted forecast model with a damped trend and weekly seasonality.

    Observation weights halve every ``half_life`` days. ``trend`` and ``weekday`` scale the trend
    and seasonal components.
    """

    half_life: float
    trend: float
    weekday: float

    def predict(self, history: np.ndarray, days: np.ndarray) -> np.ndarray:
        """Predict levels on ``days`` from ``history``, with rows for day, record count, level."""
        day_offsets = history[0] - history[0, -1]
        counts = history[1]
        levels = history[2]
        weights = counts * 2 ** (day_offsets / self.half_life)
        centred = day_offsets - np.average(day_offsets, weights=weights)
        mean = np.average(levels, weights=weights)
        # Regularise by adding 1 to the day variance, so a very short history gives no steep slope.
        slope = (
            self.trend * (weights @ (centred * levels)) / (weights @ (centred**2 + 1))
        )
        weekdays = (history[0] % 7).astype(int)
        days_ahead = days - history[0, -1]
        residuals = np.bincount(
            weekdays, weights * (levels - mean - slope * centred), 7
        )
        seasonality = residuals / (np.bincount(weekdays, weights, 7) + weights[-1])
        damped_days = DAMPING * (1 - DAMPING**days_ahead) / (1 - DAMPING)
        expected = (
            mean
            + slope * (centred[-1] + damped_days)
            + self.weekday * seasonality[days % 7]
        )
        return np.clip(expected, 0, 100)


MEAN_BASELINE = Model(np.inf, 0, 0)
CANDIDATE_MODELS = (
    MEAN_BASELINE,
    *map(Model._make, product((56, 28, 7), (0, 0.5, 1), (0, 0.5, 1))),
)


def forecast_levels(samples: DataFrame, start: date, horizon: int = 7) -> DataFrame:
    """Return forecast and actual mean levels per documented battery state and day.

    The forecast covers ``horizon`` days from ``start`` and uses only earlier data. It combines a
    recency-weighted mean, a damped trend and weekly seasonality, tuned per state by backtesting on
    the most recent days. Spark first aggregates to one row per state and calendar day, so the cost
    of model selection is independent of the number of samples.
    """
    target_days = (start - _EPOCH).days + np.arange(horizon)

    def forecast_state(daily: pd.DataFrame) -> pd.DataFrame:
        training = daily[daily["day"] < target_days[0]].sort_values("day")
        if training.empty:
            return pd.DataFrame()
        history = training[["day", "records", "actual_level"]].to_numpy(float).T
        future = (
            daily.set_index("day")
            .reindex(target_days)
            .fillna({"records": 0})
            .reset_index()
        )
        levels = _select_best_model(history, horizon).predict(history, target_days)
        return future.assign(
            battery_state=daily["battery_state"].iloc[0], forecast_level=levels
        )

    ship_library(samples.sparkSession)
    schema_fields = "battery_state string, records bigint, actual_level double, forecast_level double"
    return (
        samples.where(F.col("battery_state").isin(*BATTERY_STATES) & has_valid_level())
        .where(F.col("date") < start + timedelta(horizon))
        .groupBy(F.unix_date("date").alias("day"), "battery_state")
        .agg(
            F.count("*").alias("records"), F.avg("battery_level").alias("actual_level")
        )
        .groupBy("battery_state")
        .applyInPandas(forecast_state, f"day int, {schema_fields}")
        .select(F.date_from_unix_date("day").alias("date"), "*")
        .drop("day")
    )


def _select_best_model(history: np.ndarray, horizon: int) -> Model:
    """Select the model with the best backtest gain over the baseline, minus one standard error."""
    train_sizes = np.searchsorted(history[0], history[0] - horizon // 2)
    test_indices = np.flatnonzero(train_sizes)[-BACKTEST_DAYS:]
    if len(test_indices) < 2:
        return MEAN_BASELINE
    days = history[0].astype(int)
    counts = history[1, test_indices]
    levels = history[2, test_indices]
    predicted = [
        [m.predict(history[:, : train_sizes[i]], days[i]) for i in test_indices]
        for m in CANDIDATE_MODELS
    ]
    errors = counts * np.abs(np.array(predicted) - levels)
    gains = errors[0] - errors
    return CANDIDATE_MODELS[
        np.argmax(
            gains.mean(axis=1) - gains.std(axis=1) / np.sqrt(len(test_indices) - 1)
        )
    ]
