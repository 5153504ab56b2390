"""Multi-pattern search over word sequences, skipping positions where no pattern can end.

Implements the Wu-Manber algorithm ("A fast algorithm for multi-pattern searching", 1994) on words
instead of characters. The scan is vectorised over many cursors, each covering its own word range.
"""

from collections.abc import Iterator

import numpy as np

from voltmere.llm.arrays import mix64, ranges
from voltmere.llm.words import Words

_CURSOR_WORDS = 64
_SLOTS_PER_BLOCK = 16


class PatternSet:
    """Patterns of ``length`` words, beginning at the word indices ``starts`` in ``source``."""

    def __init__(self, source: Words, starts: np.ndarray, length: int) -> None:
        self.source, self.length = source, length
        self.block = min(3, (length + 1) // 2)
        max_shift = length - self.block + 1
        num_slots = (
            1
            << (_SLOTS_PER_BLOCK * min(len(source), len(starts) * length)).bit_length()
        )
        self.shifts = np.full(num_slots, max_shift, np.min_scalar_type(max_shift))
        ends = starts + length - 1
        for shift in reversed(range(max_shift)):
            self.shifts[self._slots(source, ends - shift)] = shift
        keys = self._bucket_keys(source, ends)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.firsts = starts[order]

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, word offset in the text, pattern start in ``source``) per match."""
        ends = self._possible_ends(words)
        text_indices = np.searchsorted(words.bounds, ends, side="right") - 1
        within_text = ends - self.length + 1 >= words.bounds[text_indices]
        ends = ends[within_text]
        text_indices = text_indices[within_text]
        keys = self._bucket_keys(words, ends)
        key_starts = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, side="right") - key_starts
        candidates = zip(
            np.repeat(text_indices, counts).tolist(),
            np.repeat(ends - self.length + 1, counts).tolist(),
            self.firsts[ranges(key_starts, counts)].tolist(),
        )
        for text_index, start, pattern_start in candidates:
            if words.phrase(start, self.length) == self.source.phrase(
                pattern_start, self.length
            ):
                yield text_index, start - int(words.bounds[text_index]), pattern_start

    def _possible_ends(self, words: Words) -> np.ndarray:
        """Return candidate end positions, where the shift is zero. Skipped words are not hashed."""
        cursors = np.arange(self.length - 1, len(words), _CURSOR_WORDS)
        limits = np.minimum(cursors + _CURSOR_WORDS, len(words))
        ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(words, cursors)]
            ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(ends)

    def _block_hashes(self, words: Words, ends: np.ndarray) -> np.ndarray:
        hashes = words.hashes(ends)
        for offset in range(1, self.block):
            hashes = mix64(hashes) + words.hashes(ends - offset)
        return hashes

    def _slots(self, words: Words, ends: np.ndarray) -> np.ndarray:
        return self._block_hashes(words, ends) & (len(self.shifts) - 1)

    def _bucket_keys(self, words: Words, ends: np.ndarray) -> np.ndarray:
        """Build lookup keys from the suffix block's bucket (high bits) and the prefix hash."""
        prefixes = self._block_hashes(words, ends - self.length + self.block)
        return self._slots(words, ends) << 32 | prefixes >> 32
