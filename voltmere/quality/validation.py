"""Validation of raw samples against the required keys and documented ranges."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltmere.functions.clock import is_plausible_timestamp
from voltmere.functions.conditions import has_known_charger, has_valid_level
from voltmere.operators.joins import join_summary, rename_device_key
from voltmere.schema import BATTERY_STATES
from voltmere.sources.files import require_not_source_folder
from voltmere.sources.parquet import read_with_schema, build_overwrite_writer
from voltmere.workspace import materialize

log = logging.getLogger(__name__)

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def build_validation_rules() -> dict[str, Column]:
    """Return each rule's failure condition, in reporting order. Only the first two fail on null."""
    return {
        "missing_timestamp": F.col("timestamp").isNull(),
        "missing_device_id": F.col("device_id").isNull(),
        "unknown_device": F.col("_unknown_device"),
        "bad_clock": ~is_plausible_timestamp(F.col("timestamp")),
        "bad_state": ~F.col("battery_state").isin(*BATTERY_STATES),
        "bad_charger": ~has_known_charger(),
        "bad_level": ~has_valid_level(),
        "bad_cpu": ~F.col("usage").between(0, 100),
    }


def validate(raw: DataFrame, devices: DataFrame, folder: str) -> dict[str, int]:
    """Write every raw row as accepted or quarantined, and return the failure count per rule.

    A single pass writes the ``verdict=accepted`` and ``verdict=quarantined`` partitions, with the
    failed rules listed in ``reasons``. Rows are joined only to the device ids missing from the
    dimension table, which are normally few enough to broadcast regardless of the dimension's size.
    """
    require_not_source_folder(raw, folder)
    unknown_ids = (
        raw.select("device_id")
        .dropna()
        .distinct()
        .join(
            rename_device_key(devices).select("device_id").distinct(),
            "device_id",
            "left_anti",
        )
    )
    unknown_devices = materialize(
        unknown_ids.withColumn("_unknown_device", F.lit(True)), "unknown-devices"
    )
    rules = build_validation_rules()
    reasons = F.concat_ws(
        ",", *(F.when(is_invalid, name) for name, is_invalid in rules.items())
    )
    failure_counts = Observation()
    validated = (
        join_summary(raw, unknown_devices, ["device_id"])
        .observe(
            failure_counts,
            *(F.count_if(is_invalid).alias(name) for name, is_invalid in rules.items())
        )
        .select(*raw.columns, F.nullif(reasons, F.lit("")).alias("reasons"))
        .withColumn(
            "verdict",
            F.when(F.col("reasons").isNull(), ACCEPTED).otherwise(QUARANTINED),
        )
    )
    build_overwrite_writer(validated).partitionBy("verdict").parquet(folder)
    log.info("Failures per rule: %s", str(failure_counts.get))
    return failure_counts.get


def read_validated_rows(
    spark: SparkSession, folder: str, raw_schema: StructType, verdict: str
) -> DataFrame:
    """Read the accepted or quarantined rows written by :func:`validate`, even if there are none."""
    schema = (
        StructType(list(raw_schema)).add("reasons", "string").add("verdict", "string")
    )
    return (
        read_with_schema(spark, folder, schema)
        .filter(F.col("verdict") == verdict)
        .drop("verdict")
    )
