"""Decompose battery drain into device model and OS version effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmere.battery.steps import drain_steps, step_aggregates
from voltmere.operators.aggregates import union_with_label, sum_columns
from voltmere.operators.joins import device_labels
from voltmere.workspace import materialize

FACTORS = ("model", "os_version")
ITERATIONS = 20

# The query plan grows with every refit, so materialize at this interval to truncate the lineage.
_REFITS_PER_PLAN = 8


def drain_effects(
    samples: DataFrame, devices: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Fit device model and OS version effects whose product is the expected hourly drain.

    Version effects are initialised to 1, and each iteration refits the model effects and then the
    version effects. The fit needs only totals per (model, version), so the samples are read once.
    """
    pair_totals = materialize(
        drain_steps(samples)
        .withColumn("level_drop", F.greatest("level_drop", F.lit(0.0)))
        .groupBy("device_id")
        .agg(*step_aggregates())
        .join(device_labels(devices, *FACTORS), "device_id")
        .groupBy(*FACTORS)
        .agg(*sum_columns("step_count", "hours", "level_drop")),
        "drain-cells",
    )
    effect = F.try_divide(F.sum("level_drop"), F.sum(F.col("hours") * F.col("effect")))
    weighted = pair_totals.withColumn("effect", F.lit(1.0))
    fitted = {}
    refits = FACTORS * iterations
    for refit_count, factor in enumerate(refits, start=1):
        fitted[factor] = weighted.groupBy(factor).agg(
            *sum_columns("step_count"), F.coalesce(effect, F.lit(0.0)).alias("effect")
        )
        if (len(refits) - refit_count) % _REFITS_PER_PLAN == 1:
            fitted[factor] = materialize(fitted[factor], "drain-effects")
        weighted = pair_totals.join(fitted[factor].drop("step_count"), factor)
    effects_by_factor = {
        name: df.withColumnRenamed(name, "factor_value") for name, df in fitted.items()
    }
    return union_with_label(effects_by_factor, "factor")
