"""Lossless CSV export and import.

The files are standard CSV: quotes are doubled, an empty field is null and ``""`` is an empty
string. Spark's defaults would trim whitespace, truncate timestamps to milliseconds and convert
empty strings to null.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from voltmere.sources.files import require_not_source_folder
from voltmere.sources.parquet import build_overwrite_writer

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_WRITE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
# Limit file size: strings may contain line breaks, so the files aren't splittable on read.
_ROWS_PER_FILE = 250_000


def export_csv(rows: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with CSV files, each with a header row."""
    require_not_source_folder(rows, folder)
    writer = build_overwrite_writer(rows).options(
        maxRecordsPerFile=_ROWS_PER_FILE, **_CSV_OPTIONS, **_TIMESTAMP_WRITE_OPTIONS
    )
    writer.csv(folder)


def import_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a CSV export with its original schema, failing on malformed records."""
    # The reader substitutes this sentinel for unquoted empty fields, then treats any field equal
    # to it as null. A random value avoids collisions with real data, including empty strings.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.options(
        multiLine=True, nullValue=null_sentinel, mode="FAILFAST", **_CSV_OPTIONS
    )
    return reader.csv(folder, schema)
