"""Exact top-k inner product search over a distributed bit-sliced index."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltmere.llm.arrays import segment_ids, ranges
from voltmere.llm.bit_slices import BitSlicedIndex, build_bit_slices
from voltmere.llm.frames import stored

_INDEX_SCHEMA = "block long, ids array<long>, low long, depth long, slices binary"
_MATCHES_SCHEMA = pa.schema(
    dict.fromkeys(("query_id", "variant", "vec_id", "score"), pa.int64())
)


def quantise(vectors: DataFrame, scale: float = 256) -> DataFrame:
    """Quantise each component x of ``embedding`` to the integer floor(scale * x).

    Returns ``vec_id`` and ``vector``. Rows with a null id, a null vector or a null or non-finite
    component are dropped. Vectors whose squared norm exceeds 64 bits are also dropped, because
    their scores could overflow.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull() & (squared_norm_bound < 2.0**63)
    )
    vector = F.transform(scaled, lambda x: F.floor(x))
    return valid_df.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def build_index(vectors: DataFrame, block_rows: int = 16_384) -> DataFrame:
    """Materialise a bit-sliced index with about ``block_rows`` quantised vectors per row."""
    # Materialised row ids distribute duplicate rows evenly and are stable across task retries.
    numbered_df = stored(
        vectors.withColumn("row", F.monotonically_increasing_id()), "vectors"
    )
    num_blocks = max(1, math.ceil(numbered_df.count() / block_rows))
    blocked_df = numbered_df.withColumn(
        "block", F.pmod(F.xxhash64("row"), F.lit(num_blocks))
    )
    return stored(
        blocked_df.groupBy("block").applyInArrow(_build_index_block, _INDEX_SCHEMA),
        "bit-slices",
    )


def search_top_k(
    index: DataFrame, queries: DataFrame, k: int, block_queries: int = 128
) -> DataFrame:
    """Return the top ``k`` matches for each query, ranked by inner product.

    The result has columns ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` must come from ``quantise``. Candidates with the query's own id are excluded, and
    ties are broken by the smaller id. Shorter vectors are zero-padded. Duplicate candidates each
    get a rank, duplicate queries are deduplicated, and queries with the same id but different
    vectors are ranked separately. A query with no candidates returns no rows.

    Query blocks are paired with every index block in a shuffle join, so neither side has to fit
    on one machine. Each block pair emits at most ``k`` rows per query.
    """
    distinct_df = queries.select("vec_id", "vector").distinct()
    num_groups = max(1, math.ceil(distinct_df.count() / block_queries))
    query = F.struct("vec_id", F.xxhash64("vector").alias("variant"), "vector")
    last_block = index.agg(F.max("block")).first()[0] or 0
    query_blocks_df = (
        distinct_df.groupBy(
            F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_groups)).alias("group")
        )
        .agg(F.collect_list(query).alias("queries"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(last_block))))
    )
    index_blocks_df = index.withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.lit(num_groups - 1)))
    )
    matches_df = index_blocks_df.join(
        query_blocks_df.hint("merge"), ["block", "group"]
    ).mapInArrow(
        partial(_search_blocks, k=k),
        "query_id long, variant long, vec_id long, score long",
    )
    rank_window = Window.partitionBy("query_id", "variant").orderBy(
        F.desc("score"), "vec_id"
    )
    rank = F.row_number().over(rank_window).alias("rank")
    return matches_df.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _build_index_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vectors = rows["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(rows), max(1, lengths.max())), np.int64)
    matrix[segment_ids(lengths), ranges(0, lengths)] = vectors.flatten().to_numpy()
    min_value = int(matrix.min())
    slices = build_bit_slices(matrix - min_value)
    return pa.table(
        {
            "block": rows["block"][:1],
            "ids": [rows["vec_id"].to_numpy()],
            "low": [min_value],
            "depth": [slices.shape[1]],
            "slices": [slices.tobytes()],
        }
    )


def _search_blocks(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for block_pair in (row for batch in batches for row in batch.to_struct_array()):
        ids = block_pair["ids"].values.to_numpy()
        shape = (-1, block_pair["depth"].as_py(), math.ceil(len(ids) / 64))
        slices = np.frombuffer(block_pair["slices"].as_py(), "<u8").reshape(shape)
        index = BitSlicedIndex(ids, block_pair["low"].as_py(), slices)
        matches = [
            (query["vec_id"], query["variant"], *match)
            for query in block_pair["queries"].as_py()
            for match in index.top(
                np.array(query["vector"], np.int64), k, query["vec_id"]
            )
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(matches, pa.struct(_MATCHES_SCHEMA))
        )
