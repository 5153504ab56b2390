"""Brand rankings by low-battery incidence and uptime.

Both tables are reduced to one row per device, or per device and brand, before the join. This
avoids skew: a device with a third of all samples contributes only one row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmere.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    to_local_timestamp,
)
from voltmere.functions.conditions import (
    EVENING_HOUR,
    LOW_LEVEL,
    is_low_before,
    is_on_battery,
)
from voltmere.functions.numbers import convert_units, round_to
from voltmere.functions.text import normalize_spelling
from voltmere.operators import filters
from voltmere.operators.aggregates import count_by
from voltmere.operators.joins import rename_device_key, device_labels
from voltmere.operators.ordering import rank_descending, top_k, top_k_per_group


def get_top_low_battery_brands(
    samples: DataFrame,
    devices: DataFrame,
    max_level: float = LOW_LEVEL,
    before_hour: int = EVENING_HOUR,
    k: int = 3,
) -> DataFrame:
    """Return the top ``k`` brands by devices discharging at a low level before ``before_hour``."""
    low_battery = filters.filter_low_before(
        filters.filter_on_battery(samples), max_level, before_hour
    )
    with_brand = (
        low_battery.select("device_id")
        .distinct()
        .join(device_labels(devices, "brand"), "device_id")
    )
    counts = count_by(with_brand, ["brand"], "low_battery_devices")
    return top_k(counts, "low_battery_devices", "brand", k)


def get_top_uptime_brands(
    samples: DataFrame,
    devices: DataFrame,
    min_seconds: int = SECONDS_PER_DAY,
    k: int = 3,
) -> DataFrame:
    """Return the top ``k`` brands by devices on battery with uptime above ``min_seconds``.

    Mean uptime covers the matching samples, each weighted by its device's row count in ``devices``.
    """
    per_device = (
        filters.filter_long_uptime(filters.filter_on_battery(samples), min_seconds)
        .groupBy("device_id")
        .agg(
            F.count("*").alias("records"),
            F.sum(F.col("up_time").cast("double")).alias("seconds"),
        )
    )
    with_brand = filters.filter_non_empty(rename_device_key(devices), ["brand"])
    weight = F.col("listings")
    mean_seconds = F.sum(weight * F.col("seconds")) / F.sum(weight * F.col("records"))
    per_brand = (
        per_device.join(
            count_by(with_brand, ["device_id", "brand"], "listings"), "device_id"
        )
        .groupBy("brand")
        .agg(
            F.count("*").alias("devices"),
            round_to(convert_units(mean_seconds, SECONDS_PER_HOUR), 1).alias(
                "avg_uptime_hours"
            ),
        )
    )
    return top_k(per_brand, "devices", "brand", k)


def compute_low_battery_rates(samples: DataFrame, devices: DataFrame) -> DataFrame:
    """Rank normalized brands by their share of devices with a low battery before the evening."""
    device_flags = samples.groupBy("device_id").agg(
        F.bool_or(is_on_battery() & is_low_before()).alias("ran_low")
    )
    with_brand = devices.filter(F.trim("brand") != "")
    brands = with_brand.select(
        F.col("id").alias("device_id"),
        normalize_spelling(F.col("brand")).alias("brand_key"),
    ).distinct()
    rates = (
        device_flags.join(brands, "device_id")
        .groupBy("brand_key")
        .agg(
            F.count("*").alias("active_devices"),
            F.count_if("ran_low").alias("low_battery_devices"),
        )
        .withColumn("low_share", F.col("low_battery_devices") / F.col("active_devices"))
    )
    share = F.col("low_share")
    ranked = rank_descending(rates, share, block=F.floor(share * 1000))
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def get_top_low_battery_brands_by_country(
    samples: DataFrame, devices: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` brands per country by low-battery devices before the local evening.

    Samples without a country or a valid time zone are excluded.
    """
    local_hour = F.hour(
        to_local_timestamp(samples.sparkSession, F.col("timestamp"), "timezone")
    )
    on_battery = filters.filter_on_battery(samples)
    low_battery = filters.filter_low_before(on_battery.withColumn("hour", local_hour))
    device_countries = low_battery.select(
        F.lower(F.trim("country_code")).alias("country"), "device_id"
    )
    with_brand = (
        filters.filter_non_empty(device_countries, ["country"])
        .distinct()
        .join(device_labels(devices, "brand"), "device_id")
    )
    counts = count_by(with_brand, ["country", "brand"], "low_battery_devices")
    top_brands = top_k_per_group(
        counts, ["country"], [F.desc("low_battery_devices"), "brand"], k
    )
    return top_brands.select("country", "rank", "brand", "low_battery_devices")
