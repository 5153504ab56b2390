r"""Vectorised pre-tokenization for a byte-level tokenizer. Tokens never cross pre-token boundaries.

Pre-tokens are the matches of this pattern, computed from the classes of adjacent characters:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
from collections.abc import Container, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from voltmere.llm.arrays import change_mask, offsets

# Letters and numbers assigned after Unicode 16. The tokenizers library still treats them as symbols.
NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 16FF4-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81
    1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF
    2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

_SYMBOL, _LETTER, _NUMBER, _BLANK = range(4)
_CONTRACTION = re.compile("'(?:[stmd]|re|ve|ll)")


def pre_tokenize_texts(
    texts: Sequence[str], never_split: Container[str] = ()
) -> tuple[pa.Array, np.ndarray]:
    """Return all UTF-8 pre-tokens and per-text offsets. Texts in ``never_split`` stay intact."""
    joined = "".join(texts)
    text_offsets = offsets(list(map(len, texts)))
    code_points = np.frombuffer(f"{joined} ".encode("utf-32-le"), "<u4")
    classes = _code_point_classes().take(code_points)
    is_start = change_mask(classes)
    is_text_boundary = np.zeros(len(code_points), bool)
    is_text_boundary[text_offsets] = True
    is_last_whitespace = (classes[:-1] == _BLANK) & is_start[1:] & ~is_text_boundary[1:]
    is_start[1:] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))
    is_start[:-1] |= is_last_whitespace
    is_start |= is_text_boundary
    for match in _CONTRACTION.finditer(joined):
        start, stop = match.span()
        if is_start[start] and not (
            is_text_boundary[start + 1] or is_text_boundary[stop - 1]
        ):
            is_start[start + 1], is_start[stop] = False, True
    for index, text in enumerate(texts):
        if text in never_split:
            is_start[text_offsets[index] + 1 : text_offsets[index + 1]] = False
    data = f"{joined} ".encode()
    is_start_byte = np.frombuffer(data, np.uint8) >> 6 != 0b10
    is_start_byte[is_start_byte.copy()] = is_start
    byte_offsets = np.flatnonzero(is_start_byte)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    pre_tokens = pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    )
    return pre_tokens, np.searchsorted(np.flatnonzero(is_start), text_offsets)


@cache
def _code_point_classes() -> np.ndarray:
    """Return the character class of every code point, treating ``NEWER_CODE_POINTS`` as symbols."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    classes = np.full(len(code_points), _SYMBOL, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _NUMBER: r"\p{N}+",
        _BLANK: r"\s+",
    }.items():
        for match in regex.finditer(pattern, characters):
            classes[slice(*match.span())] = char_class
    for bounds in (span.split("-") for span in NEWER_CODE_POINTS.split()):
        classes[int(bounds[0], 16) : int(bounds[-1], 16) + 1] = _SYMBOL
    return classes
