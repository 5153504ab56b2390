"""Probability calibration and precision/recall metrics for choosing an alert threshold."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_calibration(
    predictions: DataFrame, label_col: str, bands: int = 20
) -> DataFrame:
    """Compare predicted and observed rates of a boolean label in equal-width ``probability`` bins.

    ``precision`` and ``recall`` assume an alert on every row at or above the bin's ``threshold``.
    Empty bins are omitted. The unpartitioned windows process only one row per bin.
    """
    bin_index = F.least(F.floor(F.col("probability") * bands), F.lit(bands - 1))
    cumulative_window = Window.orderBy(F.desc("threshold"))
    true_positives = F.sum("events").over(cumulative_window)
    return (
        predictions.groupBy((bin_index / bands).alias("threshold"))
        .agg(
            F.count("*").alias("cases"),
            F.count_if(label_col).alias("events"),
            F.avg("probability").alias("predicted_rate"),
        )
        .withColumns(
            {
                "observed_rate": F.col("events") / F.col("cases"),
                "precision": true_positives / F.sum("cases").over(cumulative_window),
                "recall": F.try_divide(
                    true_positives, F.sum("events").over(Window.partitionBy())
                ),
            }
        )
    )
