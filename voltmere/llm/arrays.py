"""NumPy steps that the operators share inside their tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa

Item = TypeVar("Item")

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A permutation of unsigned 64-bit numbers in which every bit depends on all others."""
    mixed = values + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def next_power_of_two(counts: np.ndarray) -> np.ndarray:
    """Positive counts rounded up to powers of two."""
    return np.uint64(1) << np.frexp(counts - 1)[1].astype(np.uint64)


def offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths start, followed by their total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """For each element of consecutive stretches, the number of its stretch."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, concatenated."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each run of equal rows."""
    starts = np.flatnonzero(change_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def lookup_sorted(
    keys: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The indexes of the ``hashes`` that are among the sorted ``keys``, and their places there."""
    possible = np.zeros(1 << 16, bool)
    possible[keys.astype(np.uint16)] = True
    indexes = np.flatnonzero(possible.take(hashes.astype(np.uint16)))
    places = np.minimum(np.searchsorted(keys, hashes[indexes]), len(keys) - 1)
    found = keys[places] == hashes[indexes]
    return indexes[found], places[found]


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Iterable[int] | np.ndarray
) -> pa.ListArray:
    """An Arrow column in which each row holds its stretch of ``values``."""
    return pa.ListArray.from_arrays(
        pa.array(offsets(lengths), pa.int32()), pa.array(values)
    )


def batch_by_size(
    items: Iterable[Item], limit: int, size: Callable[[Item], int]
) -> Iterator[list[Item]]:
    """Consecutive items in lists, each of which ends as soon as its sizes reach ``limit``."""
    bundle, total = [], 0
    for item in items:
        bundle.append(item)
        total += size(item)
        if total >= limit:
            yield bundle
            bundle, total = [], 0
    if bundle:
        yield bundle


class PairCache:
    """Applies a function to many pairs of 31-bit numbers. A slot remembers its latest pair."""

    def __init__(
        self, function: Callable[[int, int], int], slots: int, dtype: type
    ) -> None:
        self.function = function
        self.answers = np.zeros(slots, dtype)
        self.pairs = np.full(slots, -1, np.int64)

    def __call__(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        pairs = lefts.astype(np.int64) << 31 | rights
        slots = (
            (pairs.view(np.uint64) * GOLDEN_GAMMA >> 32) * len(self.pairs) >> 32
        ).view(np.int64)
        answers = self.answers[slots]
        if len(new := np.flatnonzero(self.pairs[slots] != pairs)):
            answers[new] = list(
                map(self.function, lefts[new].tolist(), rights[new].tolist())
            )
            self.pairs[slots[new]], self.answers[slots[new]] = pairs[new], answers[new]
        return answers
