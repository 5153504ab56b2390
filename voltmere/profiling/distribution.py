"""Distribution profiles: key skew, heavy-hitter devices, quantiles and stratified sampling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltmere.functions.numbers import nan_to_null
from voltmere.operators.aggregates import count_by, union_with_label
from voltmere.operators.ordering import exact_median
from voltmere.operators.skew import join_salted
from voltmere.workspace import materialize

PARTITION_LAYOUTS = {
    "date": ("date",),
    "month": ("year", "month"),
    "device": ("device_id",),
    "state": ("battery_state",),
    "state_charger": ("battery_state", "charger"),
    "date_state_charger": ("date", "battery_state", "charger"),
}
# Column names as they appear in the raw schema.
SENSOR_COLUMNS = ("battery_level", "temperature", "usage", "up_time")
PERCENTILES = (5, 25, 50, 75, 95, 99)

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
# A frequent-items sketch of this size keeps a device's count error under 0.2% of the day's rows.
_MAX_TRACKED_DEVICES = 1000


def measure_layout_skew(
    samples: DataFrame, layouts: Mapping[str, Sequence[str]] = PARTITION_LAYOUTS
) -> DataFrame:
    """Compute the group count and group size skew for each candidate partition layout.

    The median is computed from a histogram of group sizes, since ``n`` rows can produce at most
    about ``sqrt(2n)`` distinct sizes.
    """
    # Layouts without device_id have few groups, so they all roll up from one pre-aggregation.
    coarse_keys = {
        key for keys in layouts.values() if "device_id" not in keys for key in keys
    }
    coarse_counts = count_by(samples, sorted(coarse_keys), "size")

    def compute_group_sizes(keys: Sequence[str]) -> DataFrame:
        if "device_id" in keys:
            return count_by(samples, keys, "size").select("size")
        return (
            coarse_counts.groupBy(*keys).agg(F.sum("size").alias("size")).select("size")
        )

    group_sizes = union_with_label(
        {name: compute_group_sizes(keys) for name, keys in layouts.items()}, "layout"
    )
    layout_window = Window.partitionBy("layout")
    size = F.col("size")
    frequency = F.col("records")
    return (
        count_by(group_sizes, ["layout", "size"])
        .withColumn(
            "rows_before",
            F.sum(frequency).over(layout_window.orderBy(size)) - frequency,
        )
        .withColumn("rows_total", F.sum(frequency).over(layout_window))
        .groupBy("layout")
        .agg(
            F.sum(frequency).alias("group_count"),
            F.min(size).alias("smallest_rows"),
            exact_median("size").alias("median_rows"),
            F.max(size).alias("largest_rows"),
            (F.max(size) / F.sum(size * frequency)).alias("largest_share"),
        )
    )


def find_heavy_hitter_devices(
    samples: DataFrame, min_share: float = 0.05, tolerance: float = 0.005
) -> DataFrame:
    """Find devices with at least ``min_share`` of a day's samples, using one small sketch per day.

    The threshold is lowered by ``tolerance``, which exceeds the sketch's error, so there are no
    false negatives.
    """
    threshold = min_share - tolerance
    top_devices = F.expr(
        f"approx_top_k(device_id, {int(1 / (threshold - tolerance))}, {_MAX_TRACKED_DEVICES})"
    )
    return (
        samples.groupBy("date")
        .agg(F.count("*").alias("day_records"), top_devices.alias("leaders"))
        .select(
            "date",
            "day_records",
            F.inline("leaders").alias("device_id", "approx_records"),
        )
        .filter(F.col("approx_records") >= threshold * F.col("day_records"))
        .select("date", "device_id", "day_records", "approx_records")
    )


def compute_sensor_quantiles(
    samples: DataFrame,
    sensors: Sequence[str] = SENSOR_COLUMNS,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute sensor percentiles per battery state, within 0.1% rank error. NaN is ignored."""
    readings = samples.select(
        "battery_state",
        *(nan_to_null(F.col(name).cast("double")).alias(name) for name in sensors),
    ).unpivot("battery_state", None, "measure", "value")
    quantiles = F.percentile_approx(
        "value", [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        readings.dropna()
        .groupBy("battery_state", "measure")
        .agg(
            F.count("*").alias("value_count"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .select("*", F.explode("quantiles").alias("percentile", "approx_value"))
        .select("battery_state", "measure", "percentile", "value_count", "approx_value")
    )


def stratified_sample(
    df: DataFrame,
    stratum_column: str = "battery_state",
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Sample a random ``fraction`` of the distinct rows, with at least one from every stratum.

    Rows are selected by a seeded hash of their id, so the sample is independent of physical layout.
    The row with the lowest hash in each stratum is always included. ``stratum_rows`` is the number
    of distinct ids in the stratum.
    """
    id_hash = F.xxhash64(F.lit(seed), "id")
    # Encode the stratum as a non-null string so that the join is null-safe.
    stratum_key = F.coalesce(
        F.concat(F.lit("="), F.col(stratum_column).cast("string")), F.lit("")
    )
    keyed = df.withColumn("_stratum", stratum_key)
    strata = materialize(
        keyed.groupBy("_stratum").agg(
            F.count_distinct("id").alias("stratum_rows"),
            F.min_by(F.struct(*keyed.columns), id_hash).alias("_lowest"),
        ),
        "strata",
    )
    hash_sample = keyed.filter(id_hash <= min(int(fraction * 2**64), 2**64 - 1) - 2**63)
    sampled = hash_sample.unionByName(strata.select("_lowest.*")).distinct()
    with_counts = join_salted(
        sampled, strata.drop("_lowest"), ["_stratum"], sample_from=hash_sample
    )
    return with_counts.select(*df.columns, "stratum_rows")
