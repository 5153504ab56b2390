"""Daily volume anomaly detection, to catch outages and spikes before they reach the dashboard."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltmere.functions.clock import is_plausible_timestamp
from voltmere.operators.aggregates import count_by

BASELINE_DAYS = 14
# A day is anomalous if its sample count is above or below the baseline by more than this factor.
TOLERANCE_FACTOR = 1.5


def check_daily_volume(
    samples: DataFrame,
    baseline_days: int = BASELINE_DAYS,
    tolerance_factor: float = TOLERANCE_FACTOR,
) -> DataFrame:
    """Compare each calendar day's ``records`` with the trailing median and assign a ``status``.

    The status is ``missing`` for days without samples, ``unjudged`` until half the baseline period
    has elapsed, and otherwise ``low``, ``high`` or ``ok``. Only plausible timestamps are counted,
    which bounds the unpartitioned windows to one row per day in the plausible year range.
    """
    date_window = Window.orderBy("date")
    records = F.col("records")
    baseline_window = date_window.rowsBetween(-baseline_days, -1)
    gap_end_date = F.coalesce(F.date_sub(F.lead("date").over(date_window), 1), "date")
    daily_counts = (
        count_by(samples.filter(is_plausible_timestamp(F.col("timestamp"))), ["date"])
        .withColumn("days", F.sequence("date", gap_end_date))
        .select(F.posexplode("days").alias("days_since", "date"), records)
        .select(
            "date",
            F.when(F.col("days_since") == 0, records).otherwise(0).alias("records"),
        )
    )
    baseline_median = F.percentile(records, 0.5).over(baseline_window)
    status = (
        F.when(records == 0, "missing")
        .when(2 * F.count("*").over(baseline_window) < baseline_days, "unjudged")
        .when(records * tolerance_factor < baseline_median, "low")
        .when(records > baseline_median * tolerance_factor, "high")
        .otherwise("ok")
    )
    return daily_counts.withColumns(
        {"usual_records": baseline_median, "status": status}
    )
