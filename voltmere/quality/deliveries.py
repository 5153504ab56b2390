"""Checks on daily deliveries: late-arriving data and categorical drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmere.operators.aggregates import count_by
from voltmere.operators.cleaning import clean_samples
from voltmere.workspace import materialize

CATEGORICAL_COLUMNS = (
    "battery_state",
    "charger",
    "health",
    "network_type",
    "country_code",
)


def summarize_late_arrivals(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the delay and counts of new and already seen samples per delivery and sample date."""
    first_deliveries = updates.groupBy("id").agg(
        F.min("delivered_at").alias("first_delivery")
    )
    new_ids = first_deliveries.join(raw.select("id").distinct(), "id", "left_anti")
    cleaned_updates = clean_samples(updates, keep=["delivered_at"])
    is_new = F.col("first_delivery").eqNullSafe(F.col("delivered_at"))
    return (
        cleaned_updates.select("id", "delivered_at", "date", "device_id")
        .distinct()
        .join(new_ids, "id", "left")
        .groupBy(
            "delivered_at",
            "date",
            F.datediff("delivered_at", "date").alias("days_late"),
        )
        .agg(
            F.count_if(is_new).alias("new_rows"),
            F.count_if(~is_new).alias("known_rows"),
            F.count_distinct("device_id").alias("unique_devices"),
        )
    )


def measure_categorical_drift(
    raw: DataFrame, updates: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Measure each delivery's distribution drift from the initial export. Null is its own category.

    ``distance`` is the total variation distance, computed as 1 minus the distributions' overlap.
    This needs only the values present in a delivery, avoiding a delivery-by-value cross join.
    """
    # After the union, rows from the initial export are those with a null ``delivered_at``.
    combined = updates.unionByName(raw, allowMissingColumns=True)
    unpivoted = combined.unpivot("delivered_at", list(columns), "column_name", "value")
    counts = materialize(count_by(unpivoted, unpivoted.columns), "value-counts")
    group_keys = ["delivered_at", "column_name"]
    is_export = F.col("delivered_at").isNull()
    export_shares = _value_shares(
        counts.filter(is_export), ["column_name"], "export_share"
    )
    delivery_shares = _value_shares(counts.filter(~is_export), group_keys, "share")
    overlap = F.sum(F.least("share", F.coalesce("export_share", F.lit(0.0))))
    drift = (
        delivery_shares.join(export_shares, ["column_name", "value"], "left")
        .groupBy(*group_keys)
        .agg(
            F.greatest(1 - overlap, F.lit(0.0)).alias("distance"),
            F.count_if(F.col("export_share").isNull()).alias("new_values"),
            F.count("export_share").alias("shared_values"),
        )
    )
    export_cardinality = count_by(
        counts.filter(is_export), ["column_name"], "export_values"
    )
    lost_value_count = F.coalesce("export_values", F.lit(0)) - F.col("shared_values")
    return drift.join(export_cardinality, "column_name", "left").select(
        *group_keys, "distance", "new_values", lost_value_count.alias("lost_values")
    )


def _value_shares(
    counts: DataFrame, group_keys: list[str], output_column: str
) -> DataFrame:
    """Compute each value's share of its group, wrapping values in a struct for null-safe joins."""
    totals = counts.groupBy(*group_keys).agg(F.sum("records").alias("all_records"))
    share = F.col("records") / F.col("all_records")
    return counts.join(totals, group_keys).select(
        *group_keys, F.struct("value").alias("value"), share.alias(output_column)
    )
