"""Split rows into contiguous shards of nearly equal size using a global prefix sum of row sizes."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmere.llm.frames import stored, text_bytes, unique_column_name
from voltmere.sources.tables import create_metadata_df


def stored_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus one separator."""
    return F.octet_length(text_bytes()).cast("long") + 1


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column | None = None,
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``shard`` (0 to ``num_shards - 1``) and ``slot`` (zero-based position in the shard).

    Rows are sorted by ``order_by``, their cumulative size is split into equal ranges, and each row
    is assigned to the shard containing its midpoint. A shard deviates from the target size by at
    most the largest row, so a very long text may leave an adjacent shard empty. ``size`` must be
    positive and defaults to ``stored_size``, which is 1 for null and empty texts.

    Null keys sort last and ties are ordered by size. Duplicate rows each get their own slot, so
    they may span a shard boundary. The rows are shuffled once, and only one total per partition is
    collected to the driver.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    temp_col = unique_column_name(df, "place")
    partitioned_df = stored(
        _range_partition_with_sums(
            df, stored_size() if size is None else size, order_by
        ),
        "ranges",
    )
    offsets_df, total_bytes = _compute_partition_offsets(partitioned_df)
    twice_midpoint = (
        2 * (F.col("bytes_before") + F.col("sums.bytes")) - F.col("size")
    ).cast("decimal(20)")
    sharded_df = partitioned_df.join(F.broadcast(offsets_df), "part").select(
        "row",
        F.call_function("div", twice_midpoint * num_shards, F.lit(2 * total_bytes))
        .cast("int")
        .alias("shard"),
        (F.col("rows_before") + F.col("sums.rows")).alias("position"),
    )
    shard_starts_df = sharded_df.groupBy("shard").agg(F.min("position").alias("first"))
    slot = (F.col("position") - F.col("first")).alias("slot")
    return (
        sharded_df.join(F.broadcast(shard_starts_df), "shard")
        .select("row.*", F.struct("shard", slot).alias(temp_col))
        .withColumns({name: F.col(temp_col)[name] for name in ("shard", "slot")})
        .drop(temp_col)
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write the documents to a new directory as Parquet, partitioned by ``shard``."""
    sharded_df = assign_shards(docs, num_shards)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _range_partition_with_sums(
    df: DataFrame, size: Column, order_by: Sequence[str]
) -> DataFrame:
    """Range-partition and sort the rows, then add running sums within each partition."""
    # The source partition id acts as a salt, so rows with the same key can span several ranges.
    sort_keys = [
        *(F.col("row")[name].asc_nulls_last() for name in order_by),
        "size",
        "origin",
    ]
    running_sums = F.arrow_udf(
        _running_sums, "bytes long, rows long"
    ).asNondeterministic()
    return (
        df.select(
            F.struct("*").alias("row"),
            size.cast("long").alias("size"),
            F.spark_partition_id().alias("origin"),
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("row", "size", running_sums("size").alias("sums"))
        .withColumn("part", F.spark_partition_id())
    )


def _running_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    total_bytes = row_count = 0
    for batch in batches:
        sizes = batch.to_numpy()
        sums = [total_bytes + np.cumsum(sizes), row_count + np.arange(len(sizes))]
        yield pa.StructArray.from_arrays(sums, ["bytes", "rows"])
        total_bytes = total_bytes + sizes.sum()
        row_count = row_count + len(sizes)


def _compute_partition_offsets(partitioned_df: DataFrame) -> tuple[DataFrame, int]:
    """Return each partition's starting byte and row offsets, and the total size in bytes."""
    totals = partitioned_df.groupBy("part").agg(F.sum("size"), F.count("*")).collect()
    offsets, bytes_before, rows_before = [], 0, 0
    for partition_id, size, count in sorted(totals):
        offsets.append((partition_id, bytes_before, rows_before))
        bytes_before = bytes_before + size
        rows_before = rows_before + count
    schema = "part int, bytes_before long, rows_before long"
    return (
        create_metadata_df(partitioned_df.sparkSession, offsets, schema),
        bytes_before,
    )
