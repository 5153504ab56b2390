"""Device history as a type 2 slowly changing dimension (SCD).

The merged dimension holds only current state, so joining to it attributes old samples to the
current OS version. The history keeps every version with its validity period.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltmere.lake.deliveries import DEVICE_PRECEDENCE
from voltmere.operators.joins import rename_device_key
from voltmere.operators.ordering import first_per_group
from voltmere.operators.skew import join_salted


def build_device_history(devices: DataFrame, updates: DataFrame) -> DataFrame:
    """Build one row per device ``version`` (from 1), with ``valid_from`` and exclusive ``valid_to``.

    A delivery with no changes creates no version. ``valid_from`` is null for the initial export
    and ``valid_to`` is null for the current version. Rows are deduplicated first, so each window
    partition holds at most one row per delivery.
    """
    deduplicated = first_per_group(
        updates.unionByName(devices, allowMissingColumns=True),
        ["id", "delivered_at"],
        [F.desc_nulls_last(name) for name in DEVICE_PRECEDENCE],
    )
    window = Window.partitionBy("id").orderBy(F.asc_nulls_first("delivered_at"))
    record = F.struct(*devices.columns)
    return (
        deduplicated.withColumn(
            "changed", ~record.eqNullSafe(F.lag(record).over(window))
        )
        .filter("changed")
        .select(
            *devices.columns,
            F.row_number().over(window).alias("version"),
            F.col("delivered_at").alias("valid_from"),
            F.lead("delivered_at").over(window).alias("valid_to"),
        )
    )


def join_devices_as_of(samples: DataFrame, history: DataFrame) -> DataFrame:
    """Join each sample to the device version valid at its event time (point-in-time join).

    Device records often arrive after their samples, so the first version has no lower time bound.
    Samples are never dropped or duplicated; unmatched samples get null device columns.
    """
    event_time = F.col("timestamp")
    version = F.col("version")
    within_lower_bound = (
        version.isNull() | (version == 1) | (F.col("valid_from") <= event_time)
    )
    within_upper_bound = F.col("valid_to").isNull() | (event_time < F.col("valid_to"))
    candidates = join_salted(samples, rename_device_key(history), ["device_id"], "left")
    return candidates.filter(within_lower_bound & within_upper_bound)
