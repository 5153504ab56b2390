"""String expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def quote_identifier(name: str) -> str:
    """Escape and backtick-quote a column name for safe use in expressions."""
    return "`" + name.replace("`", "``") + "`"


def is_non_empty(text: Column) -> Column:
    """Check whether a string is neither null nor empty. Whitespace counts as non-empty."""
    return text.isNotNull() & (text != "")


def normalize_spelling(text: Column) -> Column:
    """Trim and lowercase a string, and normalize it to Unicode NFC.

    Spark has no built-in NFC function, so this calls its bundled ICU library.
    """
    lowercased = F.lower(F.trim(text))
    normalized = F.reflect(
        F.lit(_ICU_NORMALIZER), F.lit("compose"), lowercased, F.lit(False)
    )
    return F.when(text.isNotNull(), normalized)


def format_timestamp(ts: Column) -> Column:
    """Format a ``TIMESTAMP_NTZ`` as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, in any session time zone."""
    ts_string = ts.cast("string")
    fraction = F.split_part(ts_string, F.lit("."), F.lit(2))
    return F.concat(
        F.substring_index(ts_string, ".", 1), F.lit("."), F.rpad(fraction, 6, "0")
    )
