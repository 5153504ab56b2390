"""Deduplicate long byte substrings by merging Burrows-Wheeler transforms, keeping the first of each.

Spark shuffles candidate text chunks into buckets of bounded size, so that identical windows are
co-located (see ``anchors``). Each bucket is split into shards, whose transforms are merged (see
``bwt``). Within an interval of merged rows that share a long enough prefix, all but the earliest
occurrence are duplicates.

A window that is too frequent for one bucket is spread over several. The earliest occurrences from
each bucket are then compared in a further pass over just those windows. Each pass reduces their
number by a factor of hundreds.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, count, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from voltmere.llm import bwt
from voltmere.llm.anchors import SOURCE_WINDOWS, WindowRouter
from voltmere.llm.arrays import batch_by_size, offsets, ranges
from voltmere.llm.frames import (
    join_annotations,
    id_sort_key,
    stored,
    text_bytes,
    text_digest,
    with_struct_fields,
)

NUM_SHARDS = 4
MERGE_BYTES = 1 << 16

_BYTE_RUN_TYPE = pa.struct(
    {
        "order": pa.int64(),
        "digest": pa.binary(),
        "offset": pa.int64(),
        "size": pa.int64(),
        "data": pa.binary(),
    }
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
_REMOVAL_RESULT_TYPE = pa.struct({"spans": _SPANS_TYPE, "kept": pa.binary()})


class TextChunk(NamedTuple):
    """A byte slice starting at ``offset`` in the text identified by ``order`` and ``digest``."""

    home: int
    order: int
    digest: bytes
    offset: int
    crowded: bool
    data: bytes


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, crowd: int = 512
) -> DataFrame:
    """Add ``spans``, the maximal runs of removed bytes, and ``kept``, the remaining bytes.

    A byte is removed if it is covered by a substring of length ``min_bytes`` that also starts
    earlier: in a document with a smaller id, or at a lower offset in the same one. Occurrences may
    overlap but never cross documents. Offsets are zero-based UTF-8 byte positions, and ``kept`` is
    binary because a span boundary may fall inside a character.

    Null and empty texts yield no spans and no bytes. Duplicate rows count as one document and get
    the same result; different texts with the same id are ordered by digest. About ``crowd``
    occurrences of a substring are merged at a time, which bounds task memory without affecting the
    result.
    """
    if min_bytes < 1 or crowd < 4:
        raise ValueError("min_bytes must be at least 1 and crowd at least 4")
    sources = stored(_with_source_id(_chunk_distinct_texts(docs, min_bytes)), "sources")
    # List each text's first occurrence, so a long text with no entry must be an exact duplicate.
    removed = sources.select("order", "digest", F.lit(None).alias("span"))
    for level in count():
        total_bytes = sources.agg(F.sum("size")).first()[0]
        if not total_bytes:
            break
        ngram_size = min_bytes if level else max(1, min_bytes * 2 // 5)
        byte_runs = _merge_pass(
            sources, WindowRouter(min_bytes, ngram_size, level, crowd), total_bytes
        )
        span = F.array("offset", F.col("offset") + F.col("size"))
        removed = removed.union(
            byte_runs.where("data IS NULL").select("order", "digest", span)
        )
        sources = byte_runs.where("data IS NOT NULL")
    spans = removed.groupBy("order", "digest").agg(
        F.collect_list("span").alias("spans")
    )
    marked = join_annotations(docs, spans, order=id_sort_key(), digest=text_digest())

    @F.arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts, span_lists)
        return pa.array(
            (
                _remove_spans(text.as_py(), text_spans.as_py(), min_bytes)
                for text, text_spans in rows
            ),
            _REMOVAL_RESULT_TYPE,
        )

    return with_struct_fields(
        marked,
        remove_spans_udf.asNondeterministic()(text_bytes(), "spans"),
        _REMOVAL_RESULT_TYPE.names,
    )


def _with_source_id(df: DataFrame) -> DataFrame:
    return df.withColumn("source", F.monotonically_increasing_id())


def _chunk_distinct_texts(docs: DataFrame, window: int) -> DataFrame:
    """Deduplicate texts, keeping the smallest id, and split them into overlapping chunks.

    Each window falls in exactly one chunk.
    """
    texts = docs.select(
        id_sort_key().alias("order"),
        text_digest().alias("digest"),
        text_bytes().alias("data"),
    )
    chunk_offsets = F.sequence(
        F.lit(0), F.octet_length("data") - window, F.lit(SOURCE_WINDOWS)
    )
    return (
        texts.where(F.octet_length("data") >= window)
        .groupBy("digest")
        .agg(F.min("order").alias("order"), F.any_value("data").alias("data"))
        .withColumn("offset", F.explode(chunk_offsets))
        .withColumn(
            "data",
            F.substring("data", F.col("offset") + 1, SOURCE_WINDOWS + window - 1),
        )
        .withColumn("size", F.octet_length("data"))
    )


def _merge_pass(
    sources: DataFrame, router: WindowRouter, total_bytes: int
) -> DataFrame:
    """Return one pass's byte runs: duplicates have null ``data``; the rest feed the next pass."""
    length = (F.col("windows") + router.window - 1).cast("int")
    chunks = (
        router.pieces(sources, total_bytes)
        .join(sources, "source")
        .withColumn(
            "data", F.substring("data", (F.col("start") + 1).cast("int"), length)
        )
        .withColumn("offset", F.col("offset") + F.col("start"))
        .select(*TextChunk._fields)
    )
    partitioned = chunks.repartition("home").sortWithinPartitions("home")
    merge = partial(_merge_buckets, window=router.window)
    return stored(
        _with_source_id(partitioned.mapInArrow(merge, from_arrow_type(_BYTE_RUN_TYPE))),
        "repeats",
    )


def _merge_buckets(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    chunks = chain.from_iterable(
        map(TextChunk, *batch.to_pydict().values()) for batch in batches
    )
    buckets = (list(bucket) for _, bucket in groupby(chunks, attrgetter("home")))
    for bucket_batch in batch_by_size(
        buckets, MERGE_BYTES, lambda bucket: sum(len(chunk.data) for chunk in bucket)
    ):
        byte_runs = _find_byte_runs(list(chain.from_iterable(bucket_batch)), window)
        yield pa.RecordBatch.from_struct_array(pa.array(byte_runs, _BYTE_RUN_TYPE))


def _find_byte_runs(chunks: list[TextChunk], window: int) -> Iterator[tuple]:
    shards = [chunks[i::NUM_SHARDS] for i in range(min(NUM_SHARDS, len(chunks)))]
    chunks = list(chain.from_iterable(shards))
    sizes = np.array([len(chunk.data) for chunk in chunks])
    chunk_offsets = offsets(sizes + 1)
    is_repeated = _mark_repeated_windows(shards, _corpus_order(chunks), window)
    skewed_indices = np.flatnonzero([chunk.crowded for chunk in chunks])
    is_unresolved = np.zeros(len(is_repeated), bool)
    is_unresolved[
        ranges(chunk_offsets[skewed_indices], sizes[skewed_indices] - window + 1)
    ] = True
    for window_mask, include_data in (
        (is_repeated, False),
        (is_unresolved & ~is_repeated, True),
    ):
        run_bounds = np.flatnonzero(np.diff(window_mask, prepend=False)).reshape(-1, 2)
        chunk_indices = (
            np.searchsorted(chunk_offsets, run_bounds[:, 0], side="right") - 1
        )
        for index, (start, stop) in zip(
            chunk_indices.tolist(),
            (run_bounds - chunk_offsets[chunk_indices, None]).tolist(),
        ):
            chunk, size = chunks[index], stop - start + window - 1
            data = chunk.data[start : start + size] if include_data else None
            yield chunk.order, chunk.digest, chunk.offset + start, size, data


def _corpus_order(chunks: list[TextChunk]) -> np.ndarray:
    """Return a corpus-order sort key for every byte and chunk terminator."""
    text_keys = sorted({(chunk.order, chunk.digest) for chunk in chunks})
    ranks = {key: rank for rank, key in enumerate(text_keys)}
    starts = np.array(
        [ranks[chunk.order, chunk.digest] << 32 | chunk.offset for chunk in chunks]
    )
    return ranges(starts, np.array([len(chunk.data) + 1 for chunk in chunks]))


def _mark_repeated_windows(
    shards: list[list[TextChunk]], corpus_order: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask over all bytes and chunk terminators, true where a repeated window starts."""
    transforms = [bwt.transform([chunk.data for chunk in shard]) for shard in shards]
    merged = bwt.merge([shard.preceding for shard in transforms], window)
    shard_offsets = offsets([len(shard.positions) for shard in transforms])
    positions = np.concatenate(
        [offset + shard.positions for offset, shard in zip(shard_offsets, transforms)]
    )
    positions = positions.take(merged.interleave)
    order = corpus_order.take(positions)
    interval_starts = np.flatnonzero(merged.common < window)
    earliest = np.minimum.reduceat(order, interval_starts).repeat(
        np.diff(interval_starts, append=len(order))
    )
    is_repeated = np.empty(len(order), bool)
    is_repeated[positions] = order > earliest
    return is_repeated


def _remove_spans(
    text: bytes, spans: list[list[int]] | None, window: int
) -> tuple[list[tuple], bytes]:
    if spans is None:
        spans = [[0, len(text)]] if len(text) >= window else []
    merged_spans, retained_parts, cursor = [], [], 0
    for start, stop in sorted(spans):
        if merged_spans and start <= cursor:
            start = merged_spans.pop()[0]
        else:
            retained_parts.append(text[cursor:start])
        cursor = max(cursor, stop)
        merged_spans.append((start, cursor))
    return merged_spans, b"".join([*retained_parts, text[cursor:]])
