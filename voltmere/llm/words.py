"""Vectorised tokenisation and word hashing for text batches, without a Python object per word."""

import re
import string
from collections.abc import Sequence

import numpy as np

from voltmere.llm.arrays import GOLDEN_GAMMA, mix64, offsets, segment_ids, ranges

_SPACE = ord(" ")
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Non-ASCII punctuation (Latin-1, general, ideographic, full-width), then kana and ideographs.
_WIDE_CHARACTER = re.compile(
    r"[\u0080-\u00bf\u2000-\u206f\u3000-\u303f\uff01-\uff0f\uff1a-\uff1f\u3040-\u9fff]"
)
_ASCII_MARKS = {
    **dict.fromkeys("‘’", "'"),
    **dict.fromkeys("“”„«»", '"'),
    **dict.fromkeys("…。！？", "."),
}


def build_translation_table(separators: bytes, lower: bool = True) -> bytes:
    """Build a ``bytes.translate`` table mapping separators to spaces and, optionally, A-Z to a-z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower else table


def fold(text: bytes) -> bytes:
    """Lowercase the text, normalise punctuation to ASCII and pad ideographs with spaces."""
    if text.isascii():
        return text.lower()
    return _WIDE_CHARACTER.sub(
        _normalise_wide_character, text.decode(errors="replace").lower()
    ).encode()


def _normalise_wide_character(match: re.Match) -> str:
    return f" {match[0]} " if match[0].isalnum() else _ASCII_MARKS.get(match[0], " ")


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a sliding view of ``data`` that reads the eight bytes at each offset as a uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


class Words:
    """Consecutively indexed words of a text batch. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: Sequence[bytes], translation_table: bytes) -> None:
        self.source = b"\n".join([b"", *texts, b"\n" * 8])
        self.data = self.source.translate(translation_table)
        is_word_byte = np.frombuffer(self.data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2] + 1
        self.stops = boundaries[1::2] + 1
        self.bounds = np.searchsorted(
            self.starts, offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return segment_ids(self.counts)

    def phrase(self, start: int, count: int) -> bytes:
        """Return ``count`` consecutive words from ``start``, joined by single spaces."""
        return b" ".join(
            self.data[self.starts[start] : self.stops[start + count - 1]].split()
        )

    def hashes(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each selected word, computed over all of its bytes."""
        starts = self.starts[indices]
        lengths = self.stops[indices] - starts
        hashes = self._chunks(starts, lengths) + lengths.view(np.uint64) * GOLDEN_GAMMA
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunks)
        byte_offsets = 8 * ranges(1, extra_chunks)
        chunks = self._chunks(
            starts[word_indices] + byte_offsets, lengths[word_indices] - byte_offsets
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(chunks + byte_offsets.view(np.uint64) * GOLDEN_GAMMA),
        )
        return mix64(hashes)

    def stem_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words longer than ``length`` bytes, and their prefix hashes.

        The prefix is the first ``length`` bytes, and ``length`` must be at most 8.
        """
        word_indices = np.flatnonzero(self.stops - self.starts > length)
        return word_indices, mix64(self._chunks(self.starts[word_indices], length))

    def _chunks(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (
            sliding_uint64_view(self.data)[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
        )
