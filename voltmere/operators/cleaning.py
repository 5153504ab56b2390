"""Transform raw samples into the processed fact table. None of these steps shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmere.functions.clock import (
    calendar_parts,
    cast_timestamp,
    event_date,
    timestamp_ntz_sql,
)
from voltmere.functions.numbers import cast_number
from voltmere.operators.filters import filter_complete
from voltmere.schema import PROCESSED_COLUMN_RENAMES, REQUIRED_KEYS, SAMPLE_COLUMNS

TEXT_MEASURES = ("battery_level", "cpu_usage", "memory_free", "memory_used")


def project_rename(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select and rename the 38 sample columns in schema order, followed by the ``keep`` columns."""
    present = set(raw_df.columns)
    missing = [name for name in SAMPLE_COLUMNS if name not in present]
    if missing:
        raise ValueError(f"The raw samples lack the columns {', '.join(missing)}")
    select_exprs = (
        f"{name} AS {PROCESSED_COLUMN_RENAMES.get(name, name)}"
        for name in SAMPLE_COLUMNS
    )
    return raw_df.selectExpr(*select_exprs, *keep)


def require_keys(
    samples_df: DataFrame, keys: Sequence[str] = REQUIRED_KEYS
) -> DataFrame:
    """Drop samples with a null in any of ``keys`` (by default, the timestamp and device id)."""
    return filter_complete(samples_df, keys)


def clean_samples(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the 42-column fact table and append the raw columns listed in ``keep``.

    Only rows with null keys are dropped. Duplicates, implausible timestamps and out-of-range
    readings are retained because each analysis applies its own validity rules.
    """
    return _with_calendar_columns(
        require_keys(_with_timestamp_ntz(project_rename(raw_df, keep)))
    )


def clean_text_samples(text_samples_df: DataFrame) -> DataFrame:
    """Cast string-typed samples, nulling invalid numbers and dropping rows with invalid timestamps."""
    typed_df = text_samples_df.select(
        cast_timestamp(F.col("timestamp")).alias("timestamp"),
        "device_id",
        "battery_state",
        "charger",
        *(cast_number(F.col(name)).alias(name) for name in TEXT_MEASURES),
        "network_type",
    )
    return _with_calendar_columns(require_keys(typed_df))


def _with_timestamp_ntz(samples_df: DataFrame) -> DataFrame:
    timestamp_sql = timestamp_ntz_sql("timestamp", dict(samples_df.dtypes)["timestamp"])
    return samples_df.withColumn("timestamp", F.expr(timestamp_sql))


def _with_calendar_columns(samples_df: DataFrame) -> DataFrame:
    """Insert date, year, month and hour columns immediately after the timestamp."""
    timestamp = F.col("timestamp")
    calendar_columns = {"date": event_date(timestamp), **calendar_parts(timestamp)}
    columns = samples_df.columns
    insert_at = columns.index("timestamp") + 1
    return samples_df.withColumns(calendar_columns).selectExpr(
        *columns[:insert_at], *calendar_columns, *columns[insert_at:]
    )
