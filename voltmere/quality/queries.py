"""Data quality jobs run over a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmere.operators.cleaning import clean_samples, require_keys
from voltmere.operators.ordering import first_per_group
from voltmere.quality import audits, deliveries, repair, validation, volume
from voltmere.sources.parquet import materialize
from voltmere.sources.tables import (
    read_devices,
    read_raw_samples,
    read_samples,
    read_table,
)
from voltmere.workspace import create_work_folder


def validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw samples into accepted and quarantined, and return the latter with reasons."""
    raw = read_raw_samples(spark, data_dir)
    folder = create_work_folder(spark, "validated")
    validation.validate(raw, read_devices(spark, data_dir), folder)
    quarantined = validation.read_validated_rows(
        spark, folder, raw.schema, validation.QUARANTINED
    )
    return quarantined.select("id", "device_id", "timestamp", "source_file", "reasons")


def dedupe_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, even if resent under a new id, and write and return them with counts."""
    readings = repair.dedupe_readings(require_keys(read_raw_samples(spark, data_dir)))
    return materialize(readings, create_work_folder(spark, "deduplicated")).select(
        "id",
        "source_file",
        "device_id",
        "timestamp",
        "battery_level",
        "copies",
        "distinct_ids",
    )


def repair_reset_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the timestamps of samples whose clock reset to 1970 after a reboot."""
    return repair.repair_reset_clocks(read_samples(spark, data_dir))


def repair_sensor_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's voltage in millivolts and temperature in Celsius, with repair status."""
    sensor_columns = ("voltage", "voltage_repair", "temperature", "temperature_repair")
    repaired = repair.repair_sensor_units(read_samples(spark, data_dir))
    return repaired.select("id", "device_id", "timestamp", *sensor_columns)


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily sample counts with the baseline, flagging missing, low and high volume."""
    return volume.check_daily_volume(read_samples(spark, data_dir))


def device_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the device join key for orphan samples, devices without samples and duplicate ids."""
    return audits.audit_device_keys(
        read_samples(spark, data_dir), read_devices(spark, data_dir)
    )


def reconcile_lake_with_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily gaps in the lake after a partial upload and their effect on the mean level."""
    samples = clean_samples(read_raw_samples(spark, data_dir), keep=["source_file"])
    return audits.reconcile_lake(samples, read_table(spark, data_dir, "lake_objects"))


def days_changed_by_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the initial export (left) with the result of upserting all updates (right), by day.

    Exact duplicates count once on both sides, so a sample resent unchanged is not a difference.
    """
    updates = read_table(spark, data_dir, "sample_updates")
    initial_export = read_samples(spark, data_dir).distinct()
    latest_updates = first_per_group(updates, ["id"], [F.desc("delivered_at")])
    upserted = initial_export.join(latest_updates, "id", "left_anti").unionByName(
        clean_samples(latest_updates)
    )
    return audits.compare_tables_by_day(initial_export, upserted)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the past dates each delivery affects, counting new and resent samples separately."""
    updates = read_table(spark, data_dir, "sample_updates")
    return deliveries.summarize_late_arrivals(
        read_raw_samples(spark, data_dir), updates
    )


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each delivery's categorical columns from the initial export."""
    updates = read_table(spark, data_dir, "sample_updates")
    return deliveries.measure_categorical_drift(
        read_raw_samples(spark, data_dir), updates
    )
