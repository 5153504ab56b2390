"""Tests for the size of Arrow batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F

from voltmere.llm.frames import BATCH_BYTES, BATCH_BYTES_CONF, prepare_session


def test_limits_arrow_batch_size_without_splitting_texts(spark):
    session = spark.newSession()
    prepare_session(session)

    @F.arrow_udf("length long, batch long")
    def measure_batch(texts: pa.Array) -> pa.Array:
        lengths = [len(text.as_py()) for text in texts]
        return pa.array(
            [{"length": length, "batch": sum(lengths)} for length in lengths]
        )

    short_len = BATCH_BYTES // 10
    long_len = 3 * BATCH_BYTES
    text = F.repeat(F.lit("a"), F.when(F.col("id") == 0, long_len).otherwise(short_len))
    sizes_df = session.range(60, numPartitions=1).select(
        measure_batch(text).alias("seen")
    )
    first, *rest = sizes_df.select("seen.*").collect()
    assert [row.length for row in (first, *rest)] == [long_len] + [short_len] * 59
    assert max(row.batch for row in rest) <= BATCH_BYTES + short_len


def test_preserves_user_configured_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF, "9m")
    prepare_session(session)
    assert session.conf.get(BATCH_BYTES_CONF) == "9m"
