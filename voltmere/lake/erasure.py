"""Erasure of stored samples for devices whose owners have withdrawn consent."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltmere.functions.clock import event_date
from voltmere.lake.rewrite import StoredTable, collect_distinct_dates, filter_by_dates
from voltmere.operators.aggregates import count_by
from voltmere.operators.skew import join_salted
from voltmere.sources import storage
from voltmere.sources.tables import journal_folder
from voltmere.workspace import materialize

log = logging.getLogger(__name__)


def get_withdrawn_devices(requests: DataFrame, as_of: date) -> DataFrame:
    """Return device ids with an erasure request that is undated or made on or before ``as_of``."""
    request_date = event_date(F.col("requested_at"))
    due_requests = requests.filter(request_date.isNull() | (request_date <= as_of))
    return due_requests.select("device_id").dropna().distinct()


def erase_devices(
    table: StoredTable,
    requests: DataFrame,
    as_of: date,
    schema: StructType | None = None,
) -> tuple[DataFrame, list[date]]:
    """Delete all samples of withdrawn devices, rewriting only the affected partitions.

    Returns ``erased_rows`` per withdrawn device, and the affected dates. Finding them reads only
    ``device_id``, and erased rows are never copied. ``schema`` is required only for an empty table.
    """
    existing = table.read(schema)
    withdrawn = materialize(get_withdrawn_devices(requests, as_of), "withdrawn")
    daily_counts = count_by(existing, ["date", "device_id"]).join(
        withdrawn, "device_id", "left_semi"
    )
    erased_counts = materialize(daily_counts, "erased-counts")
    if affected_dates := collect_distinct_dates(erased_counts):
        remaining = join_salted(
            filter_by_dates(existing, affected_dates),
            withdrawn,
            ["device_id"],
            "left_anti",
        )
        table.rewrite(remaining.select(*existing.columns), affected_dates)
    for entry in storage.glob_paths(table.spark, f"{journal_folder(table.folder)}/*"):
        log.warning(
            "%s is left from a stopped job and may hold erased rows; remove it", entry
        )
    totals = erased_counts.groupBy("device_id").agg(
        F.sum("records").alias("erased_rows")
    )
    return (
        withdrawn.join(totals, "device_id", "left").fillna(0, ["erased_rows"]),
        affected_dates,
    )
