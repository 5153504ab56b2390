"""Build and merge Burrows-Wheeler transforms (BWTs) of sharded strings.

Suffixes are sorted only within a shard. Shards are merged by refining an interleave of their rows
(Holt and McMillan, "Merging of multi-string BWTs with applications", 2014), which also yields the
longest common prefix (LCP) array (Egidi and Manzini, "Lightweight BWT and LCP merging via the gap
algorithm", 2017). Here each iteration doubles the sorted prefix length instead of extending it by
one symbol, so a depth of 100 takes seven iterations.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from voltmere.llm.arrays import change_mask, offsets

SENTINEL = 0


class BurrowsWheelerTransform(NamedTuple):
    """The BWT of ``SENTINEL``-terminated strings, with one row per suffix in sorted order."""

    preceding: np.ndarray
    """The symbol before each suffix: ``SENTINEL``, or a byte value plus one."""
    positions: np.ndarray
    """The suffix array: start offsets into the concatenated strings, including sentinels."""


class MergedTransform(NamedTuple):
    """The merged row order of several BWTs, with rows numbered consecutively across shards."""

    interleave: np.ndarray
    """The source row at each position of the merged BWT."""
    common: np.ndarray
    """The LCP array: prefix bytes each suffix shares with the previous one, capped at the depth."""


def transform(strings: Sequence[bytes]) -> BurrowsWheelerTransform:
    """Compute the BWT of one shard. Sentinels sort before all bytes, in input string order."""
    ends = offsets([len(string) + 1 for string in strings])[1:] - 1
    symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.uint16) + 1
    symbols[ends] = SENTINEL
    sort_symbols = symbols.astype(np.int64) + len(strings)
    sort_symbols[ends] = np.arange(len(strings))
    suffix_array = _sort_suffixes(sort_symbols)
    return BurrowsWheelerTransform(symbols[suffix_array - 1], suffix_array)


def merge(shards: Sequence[np.ndarray], depth: int) -> MergedTransform:
    """Merge BWTs by the first ``depth`` bytes of each suffix, using only their ``preceding`` arrays.

    Rows whose suffixes are equal up to the current depth form a block with unresolved order. Each
    iteration splits a block by the block ids of the suffixes that start that many bytes later.
    """
    blocks, successors = _first_symbols(shards)
    interleave = np.argsort(blocks, kind="stable")
    levels, prefix_length = [], 1
    while prefix_length < depth:
        levels.append((prefix_length, blocks, successors))
        keys = blocks.astype(np.int64) << 32 | blocks.take(successors)
        # Keys are already sorted within each shard, so this only merges one run per shard.
        interleave = np.argsort(keys, kind="stable")
        blocks = np.empty_like(blocks)
        blocks[interleave] = np.cumsum(
            change_mask(keys.take(interleave)), dtype=blocks.dtype
        )
        successors = successors.take(successors)
        prefix_length = 2 * prefix_length

    boundaries = np.flatnonzero(change_mask(blocks.take(interleave)))[1:]
    prev_rows = interleave[boundaries - 1]
    rows = interleave[boundaries]
    boundary_lcp = np.zeros(len(boundaries), np.int64)
    for step, blocks, successors in reversed(levels):
        matches = np.flatnonzero(blocks.take(prev_rows) == blocks.take(rows))
        boundary_lcp[matches] += step
        prev_rows[matches], rows[matches] = successors.take(
            prev_rows[matches]
        ), successors.take(rows[matches])
    lcp = np.full(len(interleave), depth)
    lcp[0], lcp[boundaries] = 0, np.minimum(boundary_lcp, depth)
    return MergedTransform(interleave, lcp)


def _first_symbols(shards: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's first symbol (sentinels made unique) and the row one byte later in the text."""
    shard_offsets = offsets([len(shard) for shard in shards])
    successors = np.concatenate(
        [
            offset + np.argsort(shard, kind="stable")
            for offset, shard in zip(shard_offsets, shards)
        ]
    )
    symbols = np.concatenate(shards).take(successors).astype(np.int32)
    sentinel_rows = np.flatnonzero(symbols == SENTINEL)
    symbols += len(sentinel_rows)
    symbols[sentinel_rows], successors[sentinel_rows] = (
        np.arange(len(sentinel_rows)),
        sentinel_rows,
    )
    return symbols, successors


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size = len(symbols)
    bits = int(symbols.max(initial=1)).bit_length()
    prefix_length = 63 // bits
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits
        keys |= padded[offset : offset + size]
    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        order = np.argsort(keys, kind="stable" if len(rows) < size else None)
        suffixes = suffixes.take(order)
        is_run_start = change_mask(keys.take(order))
        suffix_array[rows] = suffixes
        active_ranks = np.maximum.accumulate(rows * is_run_start)
        ranks[suffixes] = active_ranks
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        rows = rows.take(tied)
        suffixes = suffixes.take(tied)
        keys = active_ranks.take(tied) * size + ranks.take(suffixes + prefix_length)
        prefix_length *= 2
    return suffix_array
