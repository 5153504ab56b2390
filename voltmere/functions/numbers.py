"""Numeric expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_MIB = 1024 * 1024
FLOATING_TYPES = ("float", "double")

_DECIMAL_NUMBER = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"


def round_to(value: Column, digits: int) -> Column:
    """Round for display, with ties rounded away from zero (``HALF_UP``)."""
    return F.round(value, digits)


def convert_units(value: Column, divisor: float) -> Column:
    """Convert units by dividing by ``divisor``, for example from seconds to hours."""
    return value / float(divisor)


def cast_number(text: Column) -> Column:
    """Parse a decimal number with optional sign and exponent. Anything else becomes null."""
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates ignore it."""
    return F.nanvl(value, F.lit(None))


def null_outside_range(value: Column, low: float, high: float) -> Column:
    """Return the value if it is in ``[low, high]``, otherwise null. NaN counts as out of range."""
    return F.when(value.between(low, high), value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def is_finite(value: Column) -> Column:
    """Check whether the value is neither NaN nor infinite."""
    return F.abs(value) < float("inf")


def share_of_rows(condition: Column) -> Column:
    """Compute the fraction of a group's rows that match ``condition``. Null counts as false."""
    return F.count_if(condition) / F.count("*")


def approx_median(value: Column) -> Column:
    """Estimate a group's median to within 0.1% rank error, using a bounded-size sketch."""
    return F.percentile_approx(value, 0.5, 1000)
