"""Per-device streaming queries for latest state and low-battery alerts.

Both are aggregations, so samples from high-volume devices are partially aggregated before the
shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltmere.functions.clock import is_plausible_timestamp
from voltmere.operators.cleaning import clean_samples
from voltmere.operators.filters import filter_low_before, filter_on_battery
from voltmere.operators.joins import device_label
from voltmere.streaming import runtime
from voltmere.streaming.keyed_table import KeyedTable
from voltmere.workspace import materialize

STATE_COLUMNS = ("battery_state", "charger", "battery_level", "up_time")


def latest_state_table(folder: str) -> KeyedTable:
    """Return the table maintained by :func:`start_latest_state`."""
    return KeyedTable(folder, ["device_id"])


def start_latest_state(
    raw: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains each device's latest reading by event time.

    Late-arriving samples never overwrite newer readings. Implausible timestamps are filtered out,
    since one in the far future would block further updates to the device's state.
    """
    latest_states = (
        clean_samples(raw)
        .filter(is_plausible_timestamp(F.col("timestamp")))
        .groupBy("device_id")
        .agg(
            F.max(F.struct("timestamp", "id", *STATE_COLUMNS)).alias("latest"),
            F.min("timestamp").alias("first_seen"),
            F.count("*").alias("records"),
        )
        .selectExpr(
            "device_id",
            "latest.id AS sample_id",
            "latest.timestamp AS last_seen",
            *(f"latest.{name}" for name in STATE_COLUMNS),
            "first_seen",
            "records",
        )
    )
    return latest_state_table(folder).follow(latest_states, every)


def alert_table(folder: str) -> KeyedTable:
    """Return the table maintained by :func:`start_low_battery_alerts`."""
    return KeyedTable(folder, ["device_id", "date"])


def start_low_battery_alerts(
    raw: DataFrame, devices: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains one low-battery alert per device and day.

    The alert records the earliest low-battery sample before evening, and is updated if an earlier
    sample arrives late. The brand is null for devices missing from ``devices``.
    """
    table = alert_table(folder)
    brands = materialize(device_label(devices, "brand"), "brands")
    alerts = (
        filter_low_before(filter_on_battery(clean_samples(raw)))
        .groupBy(*table.keys)
        .agg(F.min(F.struct("timestamp", "id", "battery_level")).alias("earliest"))
        .selectExpr(
            *table.keys,
            "earliest.id AS sample_id",
            "earliest.timestamp AS alert_time",
            "earliest.battery_level",
        )
    )

    def upsert_with_brand(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df.join(brands, "device_id", "left"), batch_id)

    writer = alerts.writeStream.outputMode("update").foreachBatch(upsert_with_brand)
    return runtime.start(raw.sparkSession, writer, folder, every)
