"""Long-term battery ageing: wear trends and survival analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltmere.battery.steps import drain_steps, step_aggregates
from voltmere.functions.clock import event_date, is_plausible_timestamp
from voltmere.functions.numbers import round_to
from voltmere.operators.aggregates import sum_columns
from voltmere.operators.joins import device_labels

# Steps with the same values in these columns share a usage profile.
USAGE_COLUMNS = ("screen_on", "network_type", "power_saver_enabled")
FAILED_HEALTH = "Dead"


def compute_wear_trend(history: DataFrame) -> DataFrame:
    """Compute each device's monthly drain relative to its all-time rate for the same usage profile.

    A change in usage affects ``drain_per_hour`` but not ``relative_drain``, whose annualised slope
    is ``wear_per_year``. Window functions run only on totals per device, month and usage profile.
    """
    month = F.trunc(event_date(F.col("timestamp")), "month").alias("month")
    usage_window = Window.partitionBy("device_id", *USAGE_COLUMNS)
    baseline_rate = F.sum("level_drop").over(usage_window) / F.sum("hours").over(
        usage_window
    )
    monthly_df = (
        drain_steps(_filter_valid_history(history), USAGE_COLUMNS)
        .withColumn("level_drop", F.greatest("level_drop", F.lit(0.0)))
        .groupBy("device_id", month, *USAGE_COLUMNS)
        .agg(*step_aggregates())
        .withColumn("expected_drop", F.col("hours") * baseline_rate)
        .groupBy("device_id", "month")
        .agg(
            *sum_columns("step_count"),
            (F.sum("level_drop") / F.sum("hours")).alias("drain_per_hour"),
            F.try_divide(F.sum("level_drop"), F.sum("expected_drop")).alias(
                "relative_drain"
            ),
        )
    )
    return monthly_df.withColumn("wear_per_year", round_to(12 * _monthly_slope(), 9))


def compute_survival_by_brand(history: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute a Kaplan-Meier battery survival curve for each brand over ``days`` observed.

    A device fails when it first reports a dead battery. Devices that stop reporting without failing
    are right-censored and count as at risk only until their last report.
    """
    day = event_date(F.col("timestamp"))
    failure_date = F.min(F.when(F.col("health") == FAILED_HEALTH, day))
    by_device = _filter_valid_history(history).groupBy("device_id")
    brand_window = Window.partitionBy("brand")
    failed_or_censored = F.col("failed_devices") + F.col("left_devices")
    conditional_survival = 1 - F.col("failed_devices") / F.col("at_risk")
    return (
        by_device.agg(
            F.datediff(F.coalesce(failure_date, F.max(day)), F.min(day)).alias("days"),
            failure_date.isNotNull().alias("failed"),
        )
        .join(device_labels(devices, "brand"), "device_id")
        .groupBy("brand", "days")
        .agg(
            F.count_if("failed").alias("failed_devices"),
            F.count_if(~F.col("failed")).alias("left_devices"),
        )
        .withColumn(
            "at_risk",
            F.sum(failed_or_censored).over(brand_window.orderBy(F.desc("days"))),
        )
        .withColumn(
            "survival",
            F.product(conditional_survival).over(brand_window.orderBy("days")),
        )
        .select(
            "brand", "days", "at_risk", "failed_devices", "left_devices", "survival"
        )
    )


def _filter_valid_history(history: DataFrame) -> DataFrame:
    return history.filter(
        F.col("device_id").isNotNull() & is_plausible_timestamp(F.col("timestamp"))
    )


def _monthly_slope() -> Column:
    """Return each device's least-squares slope of ``relative_drain``, weighted by step count."""
    drain = F.col("relative_drain")
    month_index = 12 * F.year("month") + F.month("month")

    def weighted_sum(value: Column | int) -> Column:
        weighted = F.when(drain.isNotNull(), F.col("step_count") * value)
        return F.sum(weighted).over(Window.partitionBy("device_id"))

    centred = month_index - weighted_sum(month_index) / weighted_sum(1)
    return F.try_divide(weighted_sum(centred * drain), weighted_sum(centred * centred))
