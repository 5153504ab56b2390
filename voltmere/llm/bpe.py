"""Byte-level BPE encoding (by dynamic programming over prefixes) and decoding.

A token sequence is a valid BPE encoding if and only if every adjacent pair is a valid encoding of
its own bytes. Among the tokens that end a prefix, exactly one is therefore compatible with the last
token of the preceding bytes. An automaton lists the candidates, the compatible one is stored for
each prefix, and the ids are recovered by backtracking from the end. No merges are actually applied.
"""

import json
import math
from array import array
from collections.abc import Callable
from functools import cached_property, lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmere.llm.arrays import PairCache, to_list_array, offsets, ranges
from voltmere.llm.automaton import TokenAutomaton
from voltmere.llm.frames import annotate
from voltmere.llm.pieces import pre_tokenize_texts

# Per-task cache size, applied separately to encoded pieces and to token pairs.
REMEMBERED = 1 << 18

# Pieces up to this many bytes are encoded in vectorised batches, one byte position per step.
_SHORT_PIECE_LENGTH = 32
_PIECES_PER_BATCH = 1 << 13
_PAIR_SLOTS = 2 * REMEMBERED

# Tokenizer files store these bytes as is and escape the rest as U+0100, U+0101 and so on.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_ESCAPED_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=256)
)


def pre_tokenize(text: str) -> list[str]:
    """Split a text into pieces. Tokens never cross piece boundaries."""
    return pre_tokenize_texts([text])[0].cast(pa.string()).to_pylist()


class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer in the ``tokenizer.json`` format."""

    def __init__(self, description: dict) -> None:
        _validate_byte_level_bpe(description)
        ids = description["model"]["vocab"]
        self.added = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        self.spelling = {
            i: name.translate(_ESCAPED_BYTES).encode("latin-1")
            for name, i in ids.items()
        }
        # Only tokens reachable by merging get a rank; single bytes rank before every merge.
        self.rank = {
            token: -1 for token, data in self.spelling.items() if len(data) == 1
        }
        if len(self.rank) != 256:
            raise ValueError("The vocabulary must have a token for every byte")
        self.spelling |= {token: name.encode() for name, token in self.added.items()}
        self.halves, self.merge_rank = {}, {}
        for rank, merge in enumerate(description["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, token = (ids[left], ids[right]), ids[left + right]
            if all(half in self.rank for half in pair) and self.compatible(*pair):
                self.rank[token], self.halves[token], self.merge_rank[pair] = (
                    rank,
                    pair,
                    rank,
                )

    def __getstate__(self) -> dict:
        """Exclude the automaton and caches from pickling; they are rebuilt lazily."""
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a tokenizer file. Only the driver needs access to it, not the executors."""
        return cls(json.loads(Path(path).read_text("utf-8")))

    def compatible(self, left: int, right: int) -> bool:
        """Return whether encoding the concatenated bytes of two tokens yields the same two tokens.

        Their merges are undone in reverse order. The pair spanning the token boundary must never
        rank before the merge that consumed one of its tokens; ties go to the leftmost merge.
        """
        rank_limit = math.inf
        while self.merge_rank.get((left, right), math.inf) >= rank_limit:
            left_rank = self.rank[left]
            right_rank = self.rank[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, self.halves[left][1]
            elif right_rank >= 0:
                rank_limit = right_rank + 1
                right = self.halves[right][0]
            else:
                return True
        return False

    def encode(self, texts: list[bytes]) -> tuple[pa.ListArray]:
        """Encode each text as a list of token ids."""
        segments = [
            self._added_tokens.split(text.decode(errors="replace")) for text in texts
        ]
        pieces, segment_offsets = pre_tokenize_texts(
            list(chain.from_iterable(segments)), self.added
        )
        distinct = pieces.dictionary_encode()
        encoded = self._encode_distinct(
            distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids = np.frombuffer(b"".join(encoded), np.int32)
        piece_indices = distinct.indices.to_numpy()
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded)) // ids.itemsize
        ids_by_piece = to_list_array(ids, counts).take(piece_indices)
        text_offsets = segment_offsets[offsets(list(map(len, segments)))]
        return (
            to_list_array(
                ids_by_piece.flatten(),
                np.diff(ids_by_piece.offsets.to_numpy()[text_offsets]),
            ),
        )

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each sequence of token ids to bytes."""
        unknown_id = len(self._spellings) - 1
        ids = sequences.flatten().fill_null(unknown_id).to_numpy().view(np.uint32)
        token_bytes = self._spellings.take(np.minimum(ids, unknown_id))
        lengths = sequences.value_lengths().fill_null(0).to_numpy()
        return pc.binary_join(to_list_array(token_bytes, lengths), b"")

    def round_trip(self, texts: list[bytes]) -> tuple[pa.ListArray, pa.Array]:
        """Return the token ids of each text and the text decoded from them."""
        (ids,) = self.encode(texts)
        return ids, self.decode(ids).cast(pa.string())

    def _encode_distinct(self, pieces: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each piece, encoding only cache misses."""
        piece_cache = self._remembered_pieces
        if not 0 < len(piece_cache) < REMEMBERED:
            piece_cache.clear()
            piece_cache |= {
                name.encode(): array("i", [i]).tobytes()
                for name, i in self.added.items()
            }
        cached_ids = list(map(piece_cache.get, pieces))
        misses = [piece for piece, ids in zip(pieces, cached_ids) if ids is None]
        short_pieces = [piece for piece in misses if len(piece) <= _SHORT_PIECE_LENGTH]
        for start in range(0, len(short_pieces), _PIECES_PER_BATCH):
            batch = short_pieces[start : start + _PIECES_PER_BATCH]
            piece_cache.update(zip(batch, self._encode_side_by_side(batch)))
        piece_cache |= {
            piece: self._encode_piece(piece)
            for piece in misses
            if len(piece) > _SHORT_PIECE_LENGTH
        }
        return [
            piece_cache[piece] if ids is None else ids
            for piece, ids in zip(pieces, cached_ids)
        ]

    def _encode_piece(self, piece: bytes) -> bytes:
        automaton = self._automaton
        compatible = self._remembered_pairs
        last_token, state = array("i"), 0
        for end, byte in enumerate(piece):
            state = automaton.step(state, byte)
            token = automaton.longest.item(state)
            while (prev_end := end - len(self.spelling[token])) >= 0:
                if compatible(last_token[prev_end], token):
                    break
                token = automaton.shorter.item(token)
            last_token.append(token)
        ids, end = array("i"), len(piece) - 1
        while end >= 0:
            ids.append(last_token[end])
            end -= len(self.spelling[last_token[end]])
        return ids[::-1].tobytes()

    def _encode_side_by_side(self, pieces: list[bytes]) -> list[bytes]:
        """Vectorised ``_encode_piece`` that processes all prefixes of the same length per step."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        piece_offsets = offsets(sizes)
        depths = ranges(1, sizes)
        data = np.frombuffer(b"".join(pieces), np.uint8)
        last_token = np.empty(len(data), np.int64)
        states = np.zeros(len(pieces), np.int32)
        starts_by_size = piece_offsets[np.argsort(-sizes)]
        for depth in range(1, sizes.max() + 1):
            ends = starts_by_size[: np.count_nonzero(sizes >= depth)] + depth - 1
            states = self._steps(states[: len(ends)], data[ends])
            last_token[ends] = self._automaton.longest[states]
            while len(ends := ends[self._lengths[last_token[ends]] < depth]):
                candidates = last_token[ends]
                ends = ends[
                    ~self._are_compatible(
                        last_token[ends - self._lengths[candidates]], candidates
                    )
                ]
                last_token[ends] = self._automaton.shorter[last_token[ends]]
        is_end = np.zeros(len(depths), bool)
        ends = piece_offsets[1:] - 1
        while len(ends):
            is_end[ends], lengths = True, self._lengths[last_token[ends]]
            ends = (ends - lengths)[lengths < depths[ends]]
        ids = last_token[is_end].astype(np.int32)
        packed = ids.tobytes()
        byte_offsets = offsets(is_end)[piece_offsets] * ids.itemsize
        return [packed[start:stop] for start, stop in pairwise(byte_offsets.tolist())]

    @cached_property
    def _remembered_pieces(self) -> dict[bytes, bytes]:
        return {}

    @cached_property
    def _are_compatible(self) -> PairCache:
        return PairCache(self.compatible, _PAIR_SLOTS, bool)

    @cached_property
    def _steps(self) -> PairCache:
        return PairCache(self._automaton.step, _PAIR_SLOTS, np.int32)

    @cached_property
    def _lengths(self) -> np.ndarray:
        return pc.binary_length(self._spellings).to_numpy().astype(np.int64)

    @cached_property
    def _remembered_pairs(self) -> Callable[[int, int], bool]:
        return lru_cache(REMEMBERED)(self.compatible)

    @cached_property
    def _automaton(self) -> TokenAutomaton:
        return TokenAutomaton({self.spelling[token]: token for token in self.rank})

    @cached_property
    def _added_tokens(self) -> regex.Pattern:
        alternation = "|".join(
            map(regex.escape, sorted(self.added, key=len, reverse=True))
        )
        return regex.compile(f"({alternation})" if alternation else "(?!)")

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(
            [self.spelling.get(i, b"") for i in range(max(self.spelling) + 2)]
        )


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` for each text, without truncating, padding or inserting special tokens.

    Added tokens, such as an end-of-text marker, are recognised where they appear literally. Null
    and empty texts yield no ids, and invalid UTF-8 is replaced with U+FFFD.
    """
    return annotate(docs, vocabulary.encode, "token_ids array<int>")


def decode_tokens(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, keeping added tokens.

    Null lists, null ids and unknown ids decode to empty text. A truncated character becomes U+FFFD.
    """
    broadcast_vocab = rows.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def decode_ids(sequences: pa.Array) -> pa.Array:
        return broadcast_vocab.value.decode(sequences)

    decoded_bytes = decode_ids(F.col("token_ids").cast("array<int>"))
    return rows.withColumn("decoded", F.make_valid_utf8(decoded_bytes.cast("string")))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_tokens``, using one Python worker per task, not two."""
    return annotate(docs, vocabulary.round_trip, "token_ids array<int>, decoded string")


def _validate_byte_level_bpe(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or description.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token.get(name)
            for token in description["added_tokens"]
            for name in token_options
        )
    ):
        raise ValueError(
            "Only byte-level BPE without normalisation or other options is supported"
        )
