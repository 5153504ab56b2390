"""Column expressions for device timestamps.

Timestamps are ``TIMESTAMP_NTZ`` values in UTC. ``date_trunc``, ``timestampdiff`` and
``unix_micros`` would first cast them using the session time zone, which gives wrong results around
daylight saving time transitions, so this module uses date parts and interval arithmetic instead.
"""

from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Timestamps outside these years come from device clocks that were reset on reboot or misconfigured.
FIRST_PLAUSIBLE_YEAR = 2000
LAST_PLAUSIBLE_YEAR = 2030

_ISO_TIMESTAMP = r"\A *\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)? *\z"


def timestamp_ntz_literal(value: str | date) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal from an ISO string, a date or a naive datetime."""
    return F.lit(str(value)).cast("timestamp_ntz")


def cast_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, optionally with a time of day. Anything else becomes null."""
    well_formed = text.rlike(_ISO_TIMESTAMP) & ~F.ltrim(text).startswith("0000")
    return F.when(well_formed, text.try_cast("timestamp_ntz"))


def to_utc_ntz(ts: Column) -> Column:
    """Convert a time-zone-aware timestamp to ``TIMESTAMP_NTZ`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(ts), timestamp_ntz_literal("1970-01-01")
    )


def timestamp_ntz_sql(column: str, data_type: str) -> str:
    """Build SQL for a column, converted like :func:`cast_timestamp` or :func:`to_utc_ntz` if needed."""
    well_formed = (
        f"{column} RLIKE r'{_ISO_TIMESTAMP}' AND ltrim({column}) NOT LIKE '0000%'"
    )
    conversions = {
        "string": f"if({well_formed}, try_cast({column} AS TIMESTAMP_NTZ), NULL)",
        "timestamp": f"dateadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01')",
    }
    return conversions.get(data_type, column)


def event_date(ts: Column) -> Column:
    """Return the date part of a timestamp."""
    return ts.cast("date")


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Return the year, month (1-12) and hour (0-23) of a timestamp, keyed by column name."""
    return {"year": F.year(ts), "month": F.month(ts), "hour": F.hour(ts)}


def start_of_day(ts: Column) -> Column:
    """Truncate a timestamp to the day."""
    return event_date(ts).cast("timestamp_ntz")


def start_of_hour(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return start_of_day(ts) + seconds_to_interval(F.hour(ts) * SECONDS_PER_HOUR)


def seconds_to_interval(seconds: Column | int) -> Column:
    """Convert seconds to an interval that can be added to a timestamp."""
    return F.expr("INTERVAL 1 SECOND") * seconds


def epoch_micros(ts: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    micros_into_day = ((ts - start_of_day(ts)) * MICROS_PER_SECOND).cast("long")
    return (
        F.unix_date(event_date(ts)) * (SECONDS_PER_DAY * MICROS_PER_SECOND)
        + micros_into_day
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def is_plausible_timestamp(ts: Column) -> Column:
    """Check whether a timestamp falls within the plausible range of years."""
    return (ts >= timestamp_ntz_literal(f"{FIRST_PLAUSIBLE_YEAR}-01-01")) & (
        ts < timestamp_ntz_literal(f"{LAST_PLAUSIBLE_YEAR + 1}-01-01")
    )


def to_local_timestamp(spark: SparkSession, ts: Column, zone_column: str) -> Column:
    """Convert a UTC timestamp to the row's time zone, or null if it isn't an ``Area/City`` ID.

    Spark fails on unknown time zones, so IDs are validated against the JVM's time zone database.
    """
    zone_ids = spark._jvm.java.lang.String.join(
        " ", spark._jvm.java.time.ZoneId.getAvailableZoneIds()
    )
    regions = sorted(
        n for n in zone_ids.split() if "/" in n and not n.startswith("SystemV/")
    )
    is_region = F.expr(f"{zone_column} IN ({', '.join(map(repr, regions))})")
    return F.convert_timezone(F.lit("UTC"), F.when(is_region, F.col(zone_column)), ts)
