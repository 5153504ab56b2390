"""Tests for contiguous, size-balanced sharding."""

import random
import zlib
from collections import Counter

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_rows
from voltmere.llm import queries
from voltmere.llm.sharding import assign_shards, write_shards


def size(text: str | None) -> int:
    return len((text or "").encode()) + 1


def compute_expected_offsets(rows: list[tuple], num_shards: int) -> list[tuple]:
    total_bytes = sum(size(text) for _, text in rows)
    byte_offset = 0
    shard_counts = Counter()
    assignments = []
    for doc_id, text in sorted(
        rows, key=lambda r: (r[0] is None, r[0] or 0, size(r[1]))
    ):
        shard = (2 * byte_offset + size(text)) * num_shards // (2 * total_bytes)
        assignments.append((doc_id, text, shard, shard_counts[shard]))
        byte_offset += size(text)
        shard_counts[shard] += 1
    return assignments


@pytest.mark.parametrize("shards", [1, 7, 5000])
def test_shards_follow_global_prefix_sum_across_partitions_and_batches(
    spark, setting, shards
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.shuffle.partitions", 5)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    rng = random.Random(1)
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *("é" * rng.randrange(99) for _ in range(600))], start=-9
        )
    )
    rows += [(1000, "a hot row")] * 300 + [(None, "no id"), (2000, "long " * 4000)]
    rng.shuffle(rows)
    sharded_df = assign_shards(documents(spark, rows), shards)
    assert_same_rows(sharded_df.collect(), compute_expected_offsets(rows, shards))


def test_writes_one_partition_directory_per_shard(spark, tmp_path):
    rows = [(doc_id, "x" * 9) for doc_id in range(40)]
    write_shards(documents(spark, rows), str(tmp_path / "out"), 4)
    shard_rows = spark.read.parquet(str(tmp_path / "out" / "shard=2")).collect()
    assert shard_rows == [(20 + slot, "x" * 9, slot) for slot in range(10)]


def test_balanced_shards_query_matches_reference(spark, small_dir):
    rows = read_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, size(text), zlib.crc32(text.encode()), "bytes", shard, slot, None)
        for doc_id, text, shard, slot in compute_expected_offsets(rows, 16)
    ]
    assert_same_rows(queries.balanced_shards(spark, small_dir).collect(), expected)
