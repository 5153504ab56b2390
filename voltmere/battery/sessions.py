"""Sessionisation of device histories: sessions, endurance, low-battery episodes and wear."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmere.battery.steps import MAX_GAP_SECONDS
from voltmere.functions import conditions
from voltmere.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    seconds_to_interval,
    seconds_between,
)
from voltmere.operators.history import Histories
from voltmere.operators.joins import device_labels

_KEYS = ("device_id", "timestamp", "id")


def build_charger_sessions(
    samples: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Group each device's samples into sessions, with start and end times and battery levels.

    A session is a continuous period on one charger type, or unplugged. Samples with an unknown
    charger or an invalid level are ignored and do not end a session.
    """
    valid_df = samples.filter(
        conditions.has_known_charger() & conditions.has_valid_level()
    )
    projected_df = valid_df.select(*_KEYS, "charger", "battery_level")
    numbered_df = _with_session_number(projected_df, max_gap_seconds)
    reading = F.struct("timestamp", "id", "battery_level")
    sessions = numbered_df.groupBy("device_id", "session_number", "charger").agg(
        F.min(reading).alias("first"),
        F.max(reading).alias("last"),
        F.count("*").alias("records"),
    )
    start = F.col("first.timestamp")
    end = F.col("last.timestamp")
    return sessions.select(
        "device_id",
        "session_number",
        "charger",
        start.alias("start_time"),
        end.alias("end_time"),
        F.col("first.battery_level").alias("start_level"),
        F.col("last.battery_level").alias("end_level"),
        seconds_between(start, end).alias("duration_seconds"),
        "records",
    )


def compute_brand_endurance(samples: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute battery endurance per brand from each device's longest unplugged session."""
    valid_df = samples.filter(conditions.has_known_charger()).select(*_KEYS, "charger")
    longest_sessions = (
        _with_session_number(valid_df, MAX_GAP_SECONDS)
        .filter(conditions.is_unplugged())
        .groupBy("device_id", "session_number")
        .agg(seconds_between(F.min("timestamp"), F.max("timestamp")).alias("seconds"))
        .groupBy("device_id")
        .agg(F.max("seconds").alias("seconds"))
    )
    return (
        longest_sessions.join(device_labels(devices, "brand"), "device_id")
        .groupBy("brand")
        .agg(
            F.count("*").alias("devices"),
            F.count_if(F.col("seconds") > SECONDS_PER_DAY).alias("devices_over_24h"),
            (F.avg("seconds") / SECONDS_PER_HOUR).alias("avg_endurance_hours"),
            (F.max("seconds") / SECONDS_PER_HOUR).alias("max_endurance_hours"),
        )
    )


def find_low_battery_episodes(samples: DataFrame) -> DataFrame:
    """Return each low-battery episode with the next plug-in time and charger, with no gap limit."""
    is_low = conditions.is_unplugged() & conditions.is_low_battery()
    is_plugged = conditions.is_plugged()
    events = samples.filter(is_low | is_plugged).select(
        *_KEYS, "charger", "battery_level"
    )
    plug_in_event = F.when(is_plugged, F.struct("timestamp", "id", "charger"))
    episodes = (
        Histories.of(events)
        .with_first_after(rescue=plug_in_event)
        .rows.filter(is_low)
        .groupBy("device_id", "rescue")
        .agg(
            F.min(F.struct("timestamp", "id")).alias("first"),
            F.min("battery_level").alias("lowest_level"),
        )
    )
    low_time = F.col("first.timestamp")
    plugged_time = F.col("rescue.timestamp")
    return episodes.select(
        "first.id",
        "device_id",
        low_time.alias("low_time"),
        "lowest_level",
        plugged_time.alias("plugged_time"),
        "rescue.charger",
        seconds_between(low_time, plugged_time).alias("wait_seconds"),
    )


def count_reboots_and_cycles(samples: DataFrame) -> DataFrame:
    """Count each device's reboots (uptime counter resets) and equivalent full battery cycles."""
    uptime = F.when(F.col("up_time") >= 0, F.col("up_time"))
    level = conditions.valid_level()
    with_previous = Histories.of(
        samples.select(*_KEYS, "up_time", "battery_level")
    ).with_last_before(
        previous_id=F.col("id"), previous_uptime=uptime, previous_level=level
    )
    level_drop = F.greatest(F.col("previous_level") - level, F.lit(0.0))
    return (
        with_previous.rows.filter(~F.col("previous_id").eqNullSafe(F.col("id")))
        .groupBy("device_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if(uptime < F.col("previous_uptime")).alias("reboots"),
            (F.max(uptime) / SECONDS_PER_HOUR).alias("max_uptime_hours"),
            (F.sum(level_drop) / 100).alias("full_cycles"),
        )
    )


def _with_session_number(df: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Deduplicate rows and number sessions from 1, splitting on charger changes and long gaps."""
    is_session_end = (F.col("next_charger") != F.col("charger")) | (
        F.col("next_timestamp") - F.col("timestamp")
        > seconds_to_interval(max_gap_seconds)
    )
    with_next = Histories.of(df).with_next("timestamp", "charger")
    numbered_df = with_next.with_count_before("session_number", is_session_end).rows
    return numbered_df.withColumn("session_number", F.col("session_number") + 1)
