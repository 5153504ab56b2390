"""Device usage metrics: charging patterns, resource usage and sensor correlations."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmere.functions import conditions
from voltmere.functions.numbers import nan_to_null, share_of_rows
from voltmere.operators.aggregates import count_by
from voltmere.operators.joins import device_labels
from voltmere.operators.ordering import exact_percentiles, with_cumulative_counts
from voltmere.operators.skew import join_salted

MODEL_KEYS = ["brand", "model"]
# Column names from the raw schema.
CORRELATED_READINGS = (
    "battery_level",
    "memory_user",
    "screen_brightness",
    "temperature",
    "usage",
    "voltage",
)


def compute_weekly_profile(samples: DataFrame) -> DataFrame:
    """Compute plugged-in and low-battery rates by weekday (1 is Monday) and hour."""
    return samples.groupBy((F.weekday("date") + 1).alias("weekday"), "hour").agg(
        F.count("*").alias("records"),
        F.count_distinct("device_id").alias("unique_devices"),
        share_of_rows(conditions.is_plugged()).alias("plugged_share"),
        share_of_rows(conditions.is_low_battery()).alias("low_share"),
        F.avg(conditions.valid_level()).alias("avg_battery_level"),
    )


def compute_resource_usage(samples: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute exact CPU percentiles and mean memory, storage and WiFi usage by brand and model."""
    models = device_labels(devices, *MODEL_KEYS)
    free = F.col("storage_free")
    total = F.col("storage_total")
    metrics = {
        "avg_memory_used": nan_to_null(F.col("memory_used")),
        "avg_memory_free": nan_to_null(F.col("memory_free")),
        "avg_storage_free_share": F.when(
            free.between(0, total), F.try_divide(free, total)
        ),
        "wifi_share": F.when(conditions.is_on_wifi(), 1).otherwise(0),
    }
    per_device = samples.groupBy("device_id").agg(
        F.count("*").alias("records"),
        *(F.sum(value).alias(f"{name}_sum") for name, value in metrics.items()),
        *(F.count(value).alias(f"{name}_count") for name, value in metrics.items()),
    )
    means = (
        per_device.join(models, "device_id")
        .groupBy(*MODEL_KEYS)
        .agg(
            F.sum("records").alias("records"),
            F.count("*").alias("unique_devices"),
            *(
                F.try_divide(F.sum(f"{n}_sum"), F.sum(f"{n}_count")).alias(n)
                for n in metrics
            ),
        )
    )
    return means.join(
        _compute_cpu_percentiles(samples, models), MODEL_KEYS, "left"
    ).select(
        *MODEL_KEYS, "records", "unique_devices", "cpu_median", "cpu_p95", *metrics
    )


def compute_correlations_by_charger(
    samples: DataFrame, columns: Sequence[str] = CORRELATED_READINGS
) -> DataFrame:
    """Compute Pearson's r per column pair and known charger type, over rows with both values."""
    pairs = list(combinations(sorted(columns), 2))
    values = {name: nan_to_null(F.col(name).cast("double")) for name in columns}
    stacked = samples.filter(conditions.has_known_charger()).select(
        "charger",
        F.stack(
            F.lit(len(pairs)),
            *(
                expr
                for i, (a, b) in enumerate(pairs)
                for expr in (F.lit(i), values[a], values[b])
            ),
        ).alias("pair", "a", "b"),
    )
    a = F.when(F.col("b").isNotNull(), F.col("a"))
    b = F.when(F.col("a").isNotNull(), F.col("b"))
    # Floating-point error can give a constant column a tiny variance, so compare min and max.
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    pearson = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    clamped = F.when(F.abs(pearson) > 1, F.signum(pearson)).otherwise(pearson)
    correlations = stacked.groupBy("charger", "pair").agg(
        F.count(a).alias("pair_rows"), F.when(both_vary, clamped).alias("correlation")
    )
    names_a, names_b = (F.lit(list(names)) for names in zip(*pairs))
    return correlations.select(
        "charger",
        names_a[F.col("pair")].alias("measure_a"),
        names_b[F.col("pair")].alias("measure_b"),
        "pair_rows",
        "correlation",
    )


def _compute_cpu_percentiles(samples: DataFrame, models: DataFrame) -> DataFrame:
    cpu = F.col("cpu_usage")
    readings = samples.filter(cpu.between(0, 100)).select(
        "id", "device_id", "cpu_usage"
    )
    histogram = count_by(
        join_salted(readings, models, ["device_id"]), [*MODEL_KEYS, "cpu_usage"]
    )
    return (
        with_cumulative_counts(histogram, MODEL_KEYS, cpu, block=F.floor(cpu * 10))
        .groupBy(*MODEL_KEYS)
        .agg(*exact_percentiles("cpu_usage", {"cpu_median": 50, "cpu_p95": 95}))
    )
