"""Streaming sample ingestion. Spark's file sink logs each batch, so writes are exactly-once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltmere.functions.numbers import FLOATING_TYPES
from voltmere.operators.cleaning import clean_samples, require_keys
from voltmere.schema import SAMPLE_COLUMNS
from voltmere.sources.parquet import by_day
from voltmere.streaming import runtime
from voltmere.streaming.distinct import deduplicate_stream


def start_cleaning(
    raw: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Clean incoming samples and append them to a fact table partitioned by day."""
    writer = (
        by_day(clean_samples(raw)).writeStream.format("parquet").partitionBy("date")
    )
    writer = writer.option("path", runtime.table_folder(folder))
    return runtime.start(raw.sparkSession, writer, folder, every)


def start_deduplication(
    raw: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append each version of a sample once, dropping exact duplicates but keeping corrections.

    The state store holds a sample's id and a SHA-256 digest of its values, not the whole row.
    """
    samples = require_keys(raw).select(*SAMPLE_COLUMNS)
    deduped = deduplicate_stream(
        samples.withColumn("_digest", _digest(samples)), ["id", "_digest"]
    )
    writer = deduped.drop("_digest").writeStream.format("parquet")
    writer = writer.option("path", runtime.table_folder(folder))
    return runtime.start(raw.sparkSession, writer, folder, every)


def _digest(df: DataFrame) -> Column:
    """Return a SHA-256 digest of all columns in a row.

    Adding zero normalizes -0.0 to 0.0, and casting to string preserves microsecond precision.
    """
    cast_exprs = (
        f"CAST({name}{' + 0' if dtype in FLOATING_TYPES else ''} AS string)"
        for name, dtype in df.dtypes
    )
    return F.unhex(F.sha2(F.to_json(F.expr(f"array({', '.join(cast_exprs)})")), 256))
