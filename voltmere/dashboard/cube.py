"""Cube of sample totals for every combination of dimensions, with exact distinct device counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmere.operators.aggregates import LEVEL_TOTAL_COLUMNS, level_totals, sum_columns

DIMENSIONS = ("date", "charger", "battery_state", "network_type")


def build_totals_cube(
    samples: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute record count, distinct devices and mean level for each subset of ``dimensions``.

    ``rolled_up`` is a grouping ID with a bit set for each rolled-up dimension, the first dimension
    being the most significant. It distinguishes subtotal nulls from nulls in the data.

    ``DataFrame.cube`` with a distinct count would shuffle each device's aggregates once per
    grouping set. Instead, they are repartitioned by device and rolled up within each partition, so
    only totals are shuffled afterwards. A device never has more aggregate rows than the cube
    itself, regardless of its sample count.
    """
    device_totals = samples.groupBy("device_id", *dimensions).agg(*level_totals())
    masked_dimensions = {
        name: F.when(F.bit_get("rolled_up", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    return (
        device_totals.repartition("device_id")
        .withColumn("rolled_up", F.explode(F.lit(list(range(2 ** len(dimensions))))))
        .withColumns(masked_dimensions)
        .groupBy("device_id", "rolled_up", *dimensions)
        .agg(*sum_columns(*LEVEL_TOTAL_COLUMNS))
        .groupBy("rolled_up", *dimensions)
        .agg(
            *sum_columns("records"),
            F.count("*").alias("unique_devices"),
            F.try_divide(F.sum("level_sum"), F.sum("levels")).alias(
                "avg_battery_level"
            ),
        )
    )
