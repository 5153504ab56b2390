"""Row filters. All use simple predicates that push down to the Parquet scan and reject nulls."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmere.functions.clock import SECONDS_PER_DAY
from voltmere.functions.conditions import (
    EVENING_HOUR,
    LOW_LEVEL,
    is_low_before,
    is_on_battery,
)
from voltmere.functions.text import is_non_empty


def filter_complete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows with no nulls in ``columns``. Unlike ``dropna``, this keeps NaN."""
    return df.filter(
        reduce(and_, (F.col(name).isNotNull() for name in columns), F.lit(True))
    )


def filter_non_empty(df: DataFrame, columns: Sequence[str] = ("brand",)) -> DataFrame:
    """Keep rows with a non-empty string in each of ``columns``. Whitespace is not trimmed."""
    return df.filter(
        reduce(and_, (is_non_empty(F.col(name)) for name in columns), F.lit(True))
    )


def filter_on_battery(samples_df: DataFrame) -> DataFrame:
    """Keep samples taken while discharging with no charger attached."""
    return samples_df.filter(is_on_battery())


def filter_low_before(
    samples_df: DataFrame, max_level: float = LOW_LEVEL, before_hour: int = EVENING_HOUR
) -> DataFrame:
    """Keep samples taken before ``before_hour`` with a battery level at or below ``max_level``."""
    return samples_df.filter(is_low_before(max_level, before_hour))


def filter_long_uptime(
    samples_df: DataFrame, min_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Keep samples taken strictly more than ``min_seconds`` after the last reboot."""
    return samples_df.filter(F.col("up_time") > min_seconds)


def filter_date_range(
    df: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Keep rows with ``date`` between ``start`` and ``end``, inclusive. None means unbounded."""
    if start is not None:
        df = df.filter(F.col("date") >= start)
    if end is not None:
        df = df.filter(F.col("date") <= end)
    return df
