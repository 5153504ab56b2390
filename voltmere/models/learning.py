"""What the learned models share: safe inputs, and classifiers trained on counted cases."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmere.functions.numbers import null_outside_range
from voltmere.operators.aggregates import count_by
from voltmere.workspace import materialize

# What a model assumes for a reading that is missing or out of range.
TYPICAL_CPU = 20.0
TYPICAL_BRIGHTNESS = 128

_RIDGE_PENALTY = 1e-5


def indicator(condition: Column) -> Column:
    """1 where the condition holds, else 0. Null counts as no."""
    return F.when(condition, 1.0).otherwise(0.0)


def cpu_load() -> Column:
    """CPU use from 0 to 1."""
    return (
        F.coalesce(null_outside_range(F.col("cpu_usage"), 0, 100), F.lit(TYPICAL_CPU))
        / 100
    )


def effective_brightness() -> Column:
    """How brightly the screen is lit, from 0 when it is off to 1."""
    brightness = F.coalesce(
        null_outside_range(F.col("screen_brightness"), 0, 255),
        F.lit(TYPICAL_BRIGHTNESS),
    )
    return indicator(F.col("screen_on")) * brightness / 255


def round_to_multiple(value: Column, step: float) -> Column:
    """The nearest multiple of ``step``."""
    return F.rint(value / step) * step


def feature_vector(features: Sequence[Column]) -> Column:
    """The features in the form that MLlib learns from."""
    return array_to_vector(F.array(*(f.cast("double") for f in features))).alias(
        "features"
    )


def weighted_sum(weights: Sequence[float], features: Sequence[Column]) -> Column:
    """A linear model as a plain expression, so that predictions run in generated code."""
    terms = (
        float(weight) * feature
        for weight, feature in zip(weights, features, strict=True)
    )
    return sum(terms, F.lit(0.0))


@dataclass(frozen=True)
class LinearClassifier:
    """A linear score for each class that occurred in training; the highest is the most likely."""

    intercepts: Mapping[int, float]
    weights: Mapping[int, Sequence[float]]

    @classmethod
    def fit(
        cls,
        cases: DataFrame,
        label: Column,
        features: Sequence[Column],
        max_iterations: int = 40,
    ) -> "LinearClassifier":
        """Logistic regression on all cases. ``label`` numbers the classes from 0.

        The features should be coarse. Equal cases are counted in one pass and the optimiser then
        iterates over the counts, whose number doesn't grow with the data.
        """
        named = [feature.alias(f"x{i}") for i, feature in enumerate(features)]
        inputs = cases.select(label.cast("int").alias("label"), *named)
        counts = materialize(
            count_by(inputs, inputs.columns, "cases"), "training-cases"
        )
        classes = sorted(
            row.label for row in counts.select("label").distinct().collect()
        )
        if len(classes) < 2:
            return cls(
                dict.fromkeys(classes, 0.0),
                dict.fromkeys(classes, [0.0] * len(features)),
            )
        training = counts.select(
            (F.array_position(F.lit(classes), F.col("label")) - 1).alias("label"),
            feature_vector([F.col(name) for name in inputs.columns[1:]]),
            "cases",
        )
        model = LogisticRegression(
            family="multinomial",
            weightCol="cases",
            regParam=_RIDGE_PENALTY,
            maxIter=max_iterations,
            tol=1e-4,
        ).fit(training)
        return cls(
            dict(zip(classes, model.interceptVector.toArray().tolist())),
            dict(zip(classes, model.coefficientMatrix.toArray().tolist())),
        )

    def scores(self, features: Sequence[Column]) -> dict[int, Column]:
        """Each class's log-odds, up to a term that all classes share."""
        return {
            c: b + weighted_sum(self.weights[c], features)
            for c, b in self.intercepts.items()
        }

    def most_likely(self, features: Sequence[Column]) -> Column:
        """The class with the highest score, or 0 if there was nothing to learn from."""
        scored = [
            F.struct(score.alias("score"), F.lit(number).alias("number"))
            for number, score in self.scores(features).items()
        ]
        return F.array_max(F.array(*scored))["number"] if scored else F.lit(0)

    def probability(self, features: Sequence[Column]) -> Column:
        """For the classes 0 and 1, the chance of class 1."""
        scores = self.scores(features)
        if len(scores) < 2:
            return F.lit(float(min(scores, default=0.5)))
        return 1 / (1 + F.exp(scores[0] - scores[1]))
