"""Prefix filtering on blocks (word n-grams): lines within a given edit distance must share a block.

A line of n words has n overlapping blocks, padded at both ends. One edit changes at most as many
blocks as there are words in a block, which bounds how many a similar line can be missing. If all
lines rank blocks in the same order and keep one more than that bound, two similar lines both keep
their first common block (Xiao, Wang and Lin, "Ed-Join", 2008). Blocks that are rare in the corpus
rank first, so most lines keep only unique blocks and are pruned.

There is one block per word, so blocks are shuffled as packed arrays rather than rows. Each bundle
(a batch of lines) hash-partitions its blocks for counting and receives ranks for the repeated ones.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmere.llm.arrays import (
    batch_by_size,
    change_mask,
    to_list_array,
    mix64,
    offsets,
    segment_ids,
    ranges,
    find_runs,
)
from voltmere.llm.frames import stored, iter_text_blocks
from voltmere.llm.words import WHITE_SPACE, Words, build_translation_table

BLOCK_WORDS = 4

_ALPHABET = build_translation_table(WHITE_SPACE)
_MIN_PARTITIONS = 1024
_BLOCKS_PER_SORT = 1 << 19
# A slot maps a block to its lines in a bundle. The low bits are stored per block, the rest as a page.
_SLOT_BITS = 16
_SLOT_MASK = (1 << _SLOT_BITS) - 1
# Each line counts as this many extra blocks when batching, so a bundle's lines fit in one page.
_LINE_WEIGHT = 16
_NAME_BITS = 40
_PACKED_SCHEMA = "route long, bundle long, page long, keys binary, slots binary, layout array<array<long>>"
_RANKED_SCHEMA = "bundle long, page long, ranks binary, layout array<array<long>>"
_LAYOUT_TYPE = pa.list_(pa.list_(pa.int64()))


def hash_words(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes of ``lines`` and the word count per line.

    Each repeat of a word within a line gets a distinct hash, so the overlap between two lines'
    hashes is the multiset intersection of their words.
    """
    words = Words(lines, _ALPHABET)
    sorted_keys = np.sort(words.texts().view(np.uint64) << 44 | words.hashes() >> 20)
    return (
        mix64(sorted_keys << 20) + ranges(0, find_runs(sorted_keys)[1]).view(np.uint64),
        words.counts,
    )


def hash_bigrams(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word bigram hashes, padded at line boundaries, and the bigram count per line."""
    words = Words(lines, _ALPHABET)
    padded = np.zeros(len(words) + len(lines) + 1, np.uint64)
    padded[np.arange(len(words)) + words.texts() + 1] = words.hashes()
    return mix64(padded[:-1]) + padded[1:], words.counts + 1


def select_blocks(
    lines: list[bytes], min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the line index and hash of the blocks needed for the ``min_percent`` similarity threshold.

    Lines must not be blank. A few blocks with the shortest words are skipped as too common to count.
    """
    width = _width(min_percent)
    words = Words(lines, _ALPHABET)
    line_ids = words.texts()
    positions = np.arange(len(words)) + width * (line_ids + 1)
    padded = np.zeros((2, len(words) + width * (len(lines) + 2)), np.uint64)
    padded[0, positions], padded[1, positions] = (
        words.hashes(),
        words.stops - words.starts,
    )
    hashes, lengths = np.zeros((2, padded.shape[1] - width), np.uint64)
    for step in range(width):
        word_hashes, word_lengths = padded[:, step : step + len(hashes)]
        hashes = mix64(hashes + word_hashes)
        lengths = lengths + word_lengths
    hashes = hashes[positions - width // 2]
    lengths = lengths[positions - width // 2]
    ranks = (
        line_ids.view(np.uint64) << 40
        | (255 - np.minimum(lengths, 255)) << 32
        | hashes >> 32
    )
    rank_cutoffs = np.sort(ranks)[
        words.bounds[1:] - 1 - _count_skippable_blocks(words.counts, min_percent)[0]
    ]
    is_selected = ranks <= rank_cutoffs[line_ids]
    return line_ids[is_selected], hashes[is_selected]


def find_shared_blocks(lines_df: DataFrame, min_percent: int) -> DataFrame:
    """Return ``bucket`` and ``node`` pairs such that any two similar lines share a bucket.

    ``lines_df`` has ``node``, a binary ``text`` and its ``size`` in words. Blocks are counted in
    partitions whose number scales with the input. Blocks with similar frequency that first occur in
    the same line share a bucket, so near-duplicates are paired a few times rather than once per word.
    """
    parts = (
        _MIN_PARTITIONS
        + (lines_df.agg(F.sum("size")).first()[0] or 0) // _BLOCKS_PER_SORT
    )
    pack_fn = partial(_pack_batches, min_percent, parts)
    packed_df = lines_df.select("node", "text", "size").mapInArrow(
        pack_fn, _PACKED_SCHEMA
    )
    ranked_df = packed_df.groupBy("route").applyInArrow(
        _rank_repeated_blocks, _RANKED_SCHEMA
    )
    members_df = ranked_df.groupBy("bundle").applyInArrow(
        _keep_rarest_blocks, "bucket long, node long"
    )
    return stored(members_df, "members")


def _width(min_percent: int) -> int:
    return min(BLOCK_WORDS, 99 // max(100 - min_percent, 1))


def _count_skippable_blocks(
    word_counts: np.ndarray, min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return how many blocks each line can skip before and after frequency counting."""
    skip_counts = (
        word_counts - word_counts * _width(min_percent) * (100 - min_percent) // 100 - 1
    )
    return skip_counts // 4, skip_counts - skip_counts // 4


def _pack_batches(
    min_percent: int, parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_chunks() -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            word_counts = batch["size"].to_numpy()
            offset = 0
            for lines in iter_text_blocks(batch["text"]):
                line_ids, hashes = select_blocks(lines, min_percent)
                rows = slice(offset, offset := offset + len(lines))
                yield hashes, np.bincount(line_ids), nodes[
                    rows
                ], _count_skippable_blocks(word_counts[rows], min_percent)[1]

    def get_chunk_size(chunk: tuple[np.ndarray, ...]) -> int:
        return len(chunk[0]) + _LINE_WEIGHT * len(chunk[1])

    for bundle in batch_by_size(iter_chunks(), _BLOCKS_PER_SORT, get_chunk_size):
        yield from _pack_bundle(parts, *map(np.concatenate, zip(*bundle)))


def _pack_bundle(
    parts: int,
    hashes: np.ndarray,
    block_counts: np.ndarray,
    nodes: np.ndarray,
    skip_counts: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Pack a bundle for the shuffle, emitting each block at most twice to avoid partition skew.

    One slot is the first line containing the block. An overflow slot, numbered after the lines,
    covers all other occurrences. Their lines are listed in ``layout``, which is routed separately.
    """
    sorted_keys = np.sort(
        hashes << _SLOT_BITS | segment_ids(block_counts).view(np.uint64)
    )
    blocks = sorted_keys >> _SLOT_BITS
    slots = (sorted_keys & _SLOT_MASK).view(np.int64)
    is_emitted = change_mask(blocks)
    run_starts, frequencies = find_runs(blocks)
    layout = nodes, skip_counts, frequencies[frequencies > 1] - 1, slots[~is_emitted]
    overflow_indices = run_starts[frequencies > 1] + 1
    slots[overflow_indices], is_emitted[overflow_indices] = (
        len(nodes) + np.arange(len(overflow_indices)),
        True,
    )

    def build_columns(
        routes: np.ndarray, page: int, indices: np.ndarray, lengths: np.ndarray
    ) -> dict:
        return {
            "route": routes,
            "bundle": np.full(len(routes), nodes[0]),
            "page": np.full(len(routes), page),
            "keys": _to_binary(blocks[indices].astype("<u4"), lengths),
            "slots": _to_binary(slots[indices].astype("<u2"), lengths),
            "layout": pa.nulls(len(routes), _LAYOUT_TYPE),
        }

    for page in range((slots.max() >> _SLOT_BITS) + 1):
        indices = np.flatnonzero(is_emitted & (slots >> _SLOT_BITS == page))
        partition_ids = ((sorted_keys[indices] >> 32) * parts >> 32).view(np.int64)
        starts, lengths = find_runs(partition_ids)
        yield pa.record_batch(
            build_columns(partition_ids[starts], page, indices, lengths)
        )
    layout_array = to_list_array(
        to_list_array(np.concatenate(layout), list(map(len, layout))), [len(layout)]
    )
    yield pa.record_batch(
        build_columns(~abs(nodes[:1]), 0, overflow_indices[:0], [0])
        | {"layout": layout_array}
    )


def _rank_repeated_blocks(packed: pa.Table) -> pa.Table:
    """Return a packed rank (log frequency, first-line hash, slot) for each slot of a repeated block."""
    if not packed["layout"].null_count:
        layouts = packed.select(["bundle", "page", "keys", "layout"])
        return layouts.rename_columns({"keys": "ranks"})
    packed = packed.sort_by([("bundle", "ascending"), ("page", "ascending")])
    keys, row_ids = _from_binary(packed["keys"], "<u4")
    slots = _from_binary(packed["slots"], "<u2")[0]
    sorted_keys = np.sort(keys << 32 | np.arange(len(keys), dtype=np.uint64))
    order = (sorted_keys & 0xFFFFFFFF).view(np.int64)
    run_starts, frequencies = find_runs(sorted_keys >> 32)
    run_starts = run_starts[frequencies > 1]
    frequencies = frequencies[frequencies > 1]
    first_indices = order[run_starts]
    line_hashes = mix64(
        mix64(packed["bundle"].to_numpy().view(np.uint64))[row_ids[first_indices]]
        + slots[first_indices]
    )
    buckets = (
        np.frexp(frequencies - 1)[1].astype(np.uint64) << _NAME_BITS
        | line_hashes >> 64 - _NAME_BITS
    )
    ranks = np.zeros(len(keys), np.uint64)
    ranks[order[ranges(run_starts, frequencies)]] = np.repeat(buckets, frequencies)
    repeated = np.flatnonzero(ranks)
    starts, lengths = find_runs(row_ids[repeated])
    packed_ranks = _to_binary(
        (ranks[repeated] << _SLOT_BITS | slots[repeated]).astype("<u8"), lengths
    )
    source_rows = packed.select(["bundle", "page", "layout"]).take(
        row_ids[repeated[starts]]
    )
    return source_rows.add_column(2, "ranks", packed_ranks)


def _keep_rarest_blocks(ranked: pa.Table) -> pa.Table:
    """Return the buckets of each line in a bundle, dropping its most frequent blocks up to its skip count."""
    layout = ranked["layout"].drop_null()[0]
    nodes, skip_counts, overflow_counts, slot_lines = (
        field.values.to_numpy() for field in layout
    )
    ranks, row_ids = _from_binary(ranked["ranks"], "<u8")
    slots = ranked["page"].to_numpy()[row_ids] << _SLOT_BITS | (
        ranks & _SLOT_MASK
    ).view(np.int64)
    counts = np.concatenate((np.ones(len(nodes), np.int64), overflow_counts))
    slot_lines = np.concatenate((np.arange(len(nodes)), slot_lines)).view(np.uint64)
    line_ids = slot_lines[ranges(offsets(counts)[slots], counts[slots])]
    bucket_bits = 64 - _SLOT_BITS
    sorted_keys = np.sort(
        line_ids << bucket_bits | np.repeat(ranks >> _SLOT_BITS, counts[slots])
    )
    starts, lengths = find_runs(sorted_keys >> bucket_bits)
    prefix_keys = sorted_keys[
        ranges(
            starts,
            np.maximum(lengths - skip_counts[sorted_keys[starts] >> bucket_bits], 0),
        )
    ]
    line_ids, buckets = np.divmod(
        prefix_keys[change_mask(prefix_keys)], 1 << bucket_bits
    )
    return pa.table({"bucket": buckets.view(np.int64), "node": nodes[line_ids]})


def _to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Serialize ``values`` to an Arrow binary array with ``lengths[i]`` values in row ``i``."""
    bounds = (offsets(lengths) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _from_binary(column: pa.ChunkedArray, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a binary column into a flat array of values and the row index of each."""
    values = np.frombuffer(b"".join(column.to_numpy()), dtype)
    return values.astype(np.uint64), segment_ids(
        pc.binary_length(column).to_numpy() // values.itemsize
    )
