"""Charging models: time-to-full prediction and charger type imputation."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmere.functions import conditions
from voltmere.functions.clock import timestamp_ntz_literal, seconds_between
from voltmere.functions.numbers import approx_median
from voltmere.functions.sensors import voltage_millivolts
from voltmere.models.learning import LinearClassifier, indicator, round_to_multiple
from voltmere.operators.history import Histories
from voltmere.operators.joins import join_summary
from voltmere.schema import BATTERY_STATES, CHARGERS
from voltmere.workspace import materialize

# A charge that takes longer than this most likely had an unrecorded interruption.
MAX_CHARGE_MINUTES = 360
# Training example count at which a device's pace factor gets a shrinkage weight of 0.5.
PRIOR_CASES = 5.0

_DEFAULT_MINUTES_PER_POINT = 1.5
_LEVEL_BAND_WIDTH = 5


def charging_cases(samples: DataFrame) -> DataFrame:
    """Return charging samples that stayed plugged in to 100%, labelled with ``actual_minutes``."""
    level = F.col("battery_level")
    is_example = F.col("is_case")
    is_full = level == 100
    is_unplugged = conditions.is_unplugged()
    is_charging = (F.col("battery_state") == "Charging") & (level >= 0) & (level < 100)
    # A sample can be both an example and the end event of an earlier one, so emit a row per role.
    # End events sort first on timestamp ties, so examples only match strictly later end events.
    role_flags = F.array(
        F.when(is_full | is_unplugged, False), F.when(is_charging, True)
    )
    events = samples.select(
        "id",
        "device_id",
        "timestamp",
        "charger",
        level,
        F.explode(role_flags).alias("is_case"),
    ).filter(is_example.isNotNull())
    with_end_times = Histories.of(
        events, order=["timestamp", "is_case", "id"]
    ).with_first_after(
        full_time=F.when(~is_example & is_full, F.col("timestamp")),
        unplugged_time=F.when(~is_example & is_unplugged, F.col("timestamp")),
    )
    minutes = seconds_between(F.col("timestamp"), F.col("full_time")) / 60
    stayed_plugged = F.col("full_time") <= F.coalesce("unplugged_time", "full_time")
    return (
        with_end_times.rows.filter(
            is_example & stayed_plugged & (minutes <= MAX_CHARGE_MINUTES)
        )
        .withColumn("actual_minutes", minutes)
        .drop("is_case", "unplugged_time")
        .distinct()
    )


def predict_time_to_full(samples: DataFrame, cutoff: date) -> DataFrame:
    """Train on charges completed before ``cutoff`` and predict minutes to full from then on.

    The prediction is the product of the remaining percentage points, the median pace (minutes per
    point) for the charger type and level bin, and a per-device pace factor. Medians are used
    because they minimise the absolute error.
    """
    remaining_points = 100 - F.col("battery_level")
    examples = materialize(
        charging_cases(samples).withColumns(
            {
                "source": F.when(conditions.is_plugged(), F.col("charger")).otherwise(
                    "unknown"
                ),
                "band": F.floor(F.col("battery_level") / _LEVEL_BAND_WIDTH),
                "pace": F.col("actual_minutes") / remaining_points,
            }
        ),
        "charging-cases",
    )
    is_training = F.col("full_time") < timestamp_ntz_literal(cutoff)
    with_baseline = examples.withColumn(
        "usual_pace", _median_minutes_per_point(examples.filter(is_training))
    )
    shrinkage_weight = F.count("*") / (F.count("*") + PRIOR_CASES)
    device_factors = (
        with_baseline.filter(is_training)
        .groupBy("device_id")
        .agg(
            F.pow(
                approx_median(F.col("pace") / F.col("usual_pace")), shrinkage_weight
            ).alias("own_pace")
        )
    )
    predicted = (
        remaining_points * F.col("usual_pace") * F.coalesce("own_pace", F.lit(1.0))
    )
    holdout = with_baseline.filter(F.col("timestamp") >= timestamp_ntz_literal(cutoff))
    return join_summary(holdout, device_factors, ["device_id"]).select(
        "id",
        "device_id",
        "actual_minutes",
        F.least(predicted, F.lit(float(MAX_CHARGE_MINUTES))).alias("predicted_minutes"),
    )


def impute_charger(samples: DataFrame, cutoff: date) -> DataFrame:
    """Predict the charger for unlabelled samples and, for validation, all from ``cutoff`` onward.

    Each charger type adds a characteristic offset to the voltage expected from the battery level.
    The classifier is trained on that residual and the battery state of samples before ``cutoff``.
    """
    readings = samples.select(
        "id", "date", "charger", "battery_state", "battery_level", "voltage"
    ).distinct()
    is_labelled = F.coalesce(conditions.has_known_charger(), F.lit(False))
    is_training = is_labelled & (F.col("date") < cutoff)
    training = materialize(readings.filter(is_training), "labelled-samples")
    residual = F.col("lift")
    state = F.col("battery_state")
    features = [
        F.coalesce(residual, F.lit(0.0)),
        indicator(residual.isNull()),
        *(indicator(state == category) for category in BATTERY_STATES),
    ]
    residual_expr = _voltage_residual(training)
    chargers = F.lit(list(CHARGERS))
    model = LinearClassifier.fit(
        training.withColumn("lift", residual_expr),
        F.array_position(chargers, F.col("charger")) - 1,
        features,
    )
    return (
        readings.filter(~is_training)
        .withColumn("lift", residual_expr)
        .select(
            "id",
            "charger",
            chargers[model.most_likely(features)].alias("predicted_charger"),
        )
    )


def _median_minutes_per_point(training: DataFrame) -> Column:
    """Build a lookup expression for the median pace by ``source`` and ``band``.

    Falls back to the source's median, then the overall median. With only four sources and twenty
    bands, the medians are safe to collect to the driver.
    """
    key = F.concat_ws("/", "source", "band")
    medians = training.rollup("source", "band").agg(
        approx_median(F.col("pace")).alias("pace")
    )
    fitted_paces = dict(medians.select(key, "pace").dropna().collect())
    paces = {"": _DEFAULT_MINUTES_PER_POINT, **fitted_paces}
    lookup = F.map_from_arrays(F.lit(list(paces)), F.lit(list(paces.values())))
    return F.coalesce(lookup[key], lookup[F.col("source")], F.lit(paces[""]))


def _voltage_residual(training: DataFrame) -> Column:
    """Return the residual of voltage regressed on battery level, rounded to the nearest 5 mV."""
    level = conditions.valid_level()
    # Fit each charger type separately so that their voltage offsets don't bias the slope.
    fits = training.groupBy("charger").agg(
        F.regr_count(voltage_millivolts(), level).alias("cases"),
        F.regr_slope(voltage_millivolts(), level).alias("slope"),
        F.regr_intercept(voltage_millivolts(), level).alias("intercept"),
    )
    _, slope, intercept = max(
        fits.drop("charger").dropna().collect(), default=(0, 0.0, 0.0)
    )
    return round_to_multiple(voltage_millivolts() - (intercept + slope * level), 5)
