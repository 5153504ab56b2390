"""Language identification by rank-order profiles of character n-grams.

A profile lists the top n-grams of a text or language by descending frequency. A text is assigned
the language with the smallest out-of-place distance (Cavnar and Trenkle, "N-gram-based text
categorization", 1994). N-grams of one to three characters are extracted from lower-cased runs of
letters padded with a space on each side.
"""

import re
import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltmere.llm.arrays import batch_by_size, lookup_sorted, offsets, ranges, find_runs
from voltmere.llm.frames import BLOCK_BYTES, annotate, iter_text_blocks, text_bytes

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

# An n-gram is identified by a polynomial hash of its code points, truncated to GRAM_BITS bits.
GRAM_BASE = 1_000_003
GRAM_BITS = 44
_GRAM_MASK = (1 << GRAM_BITS) - 1
# N-grams never cross whitespace, so long texts can be split there and counted in chunks.
_CHUNK_PATTERN = re.compile(rb".{0,%d}\S*" % BLOCK_BYTES, re.DOTALL)
# Per-chunk overhead in bytes. It limits the groups per block so that a group index and any three
# letters can be packed into 64 bits.
_CHUNK_WEIGHT = 2 * BLOCK_BYTES >> 9


class LanguageProfiles:
    """The ``size`` most frequent n-grams of each language, in rank order."""

    def __init__(self, grams: Mapping[str, Sequence[int]], size: int) -> None:
        self.languages, self.size = sorted(grams), size
        self.grams = np.array(
            sorted({gram for profile in grams.values() for gram in profile}), np.int64
        )
        self.places = [
            np.searchsorted(self.grams, grams[name]) for name in self.languages
        ]

    def identify(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """Return the nearest language and its similarity score for each text."""
        text_indices, grams, ranks = _build_text_profiles(texts, self.size)
        known, gram_indices = lookup_sorted(self.grams, grams)
        max_distances = np.bincount(text_indices, minlength=len(texts)) * self.size
        nearest = np.full(len(texts), -1)
        best_distances = np.full(len(texts), np.inf)
        for language, profile_indices in enumerate(self.places):
            profile_ranks = np.full(len(self.grams), 2 * self.size)
            profile_ranks[profile_indices] = np.arange(len(profile_indices))
            out_of_place = np.full(len(grams), self.size)
            out_of_place[known] = np.minimum(
                np.abs(profile_ranks[gram_indices] - ranks[known]), self.size
            )
            distances = np.bincount(text_indices, out_of_place, len(texts))
            is_closer = (distances < best_distances) & (max_distances > 0)
            nearest[is_closer], best_distances[is_closer] = (
                language,
                distances[is_closer],
            )
        names = [*self.languages, UNDETERMINED]
        return [names[i] for i in nearest], np.maximum(
            1 - best_distances / np.maximum(max_distances, 1), 0
        )


def fit_profiles(docs: DataFrame, size: int = 400) -> LanguageProfiles:
    """Count the n-grams in ``text`` by ``lang`` and keep the ``size`` most frequent per language.

    Rows with a null ``lang`` are ignored, and duplicate rows are all counted. Counts are
    pre-aggregated before the shuffle, so a dominant language doesn't cause skew.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), text_bytes().alias("text")
    )
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    ranked = (
        labelled.mapInArrow(
            _count_ngrams_by_language, "lang string, gram long, count long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") <= size)
    )
    grams_by_rank = F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"]
    profiles = (
        ranked.groupBy("lang")
        .agg(grams_by_rank)
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return LanguageProfiles(dict(profiles), size)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score``, based only on ``text``.

    The score is 1 - out-of-place distance / maximum possible distance: 1 for identical profiles
    and 0 for no shared n-grams. Ties are broken by language name. Texts that are null or contain no
    letters get ``und`` and 0, as do all texts if ``profiles`` has no languages.
    """
    return annotate(docs, profiles.identify, "lang_pred string, score double")


@cache
def _letter_mask() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _count_ngrams(texts: list[bytes], groups: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count n-grams per group. Return (group, n-gram, count) arrays sorted by group and n-gram."""
    chunks = [
        (group, chunk)
        for group, text in zip(groups, texts)
        for chunk in _CHUNK_PATTERN.findall(text)
    ]
    blocks = batch_by_size(
        chunks, 2 * BLOCK_BYTES, lambda chunk: len(chunk[1]) + _CHUNK_WEIGHT
    )
    keys, counts = map(
        np.concatenate, zip(*(_count_packed_keys(*zip(*block)) for block in blocks))
    )
    order = np.argsort(keys)
    keys, counts = _sum_by_key(keys[order], counts[order])
    return keys >> GRAM_BITS, keys & _GRAM_MASK, counts


def _count_packed_keys(
    groups: Sequence[int], texts: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return (group, n-gram) pairs packed into integer keys, and their counts.

    Only trigrams centred on a letter are counted directly. Every shorter n-gram starts at such a
    letter or at the preceding space, so its count is derived by summing trigram counts.
    """
    padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
    symbols, code_points = _encode_characters("".join(padded))
    bits = (len(code_points) - 1).bit_length()
    mask = (1 << bits) - 1
    groups, group_indices = np.unique(np.array(groups, np.int64), return_inverse=True)
    dtype = np.uint32 if len(groups) << 3 * bits <= 1 << 32 else np.uint64
    packed = np.repeat(group_indices.astype(dtype), [len(text) for text in padded])[
        1:-1
    ]
    for column in (symbols[1:-1], symbols[2:], symbols[:-2]):
        packed <<= bits
        packed |= column
    packed.sort()
    run_starts, counts = find_runs(packed)
    is_letter = packed[run_starts] >> 2 * bits & mask > 0
    trigrams = packed[run_starts[is_letter]].astype(np.int64)
    counts = counts[is_letter]
    is_word_start = trigrams & mask == 0

    def hash_ngrams(keys: np.ndarray, *positions: int, gram: int = 0) -> np.ndarray:
        for position in positions:
            gram = (
                gram * GRAM_BASE + code_points[keys >> position * bits & mask]
            ) & _GRAM_MASK
        return groups[keys >> len(positions) * bits] << GRAM_BITS | gram

    bigrams, bigram_counts = _sum_by_key(trigrams >> bits, counts)
    unigrams, unigram_counts = _sum_by_key(bigrams >> bits, bigram_counts)
    word_starts, word_start_counts = _sum_by_key(
        trigrams[is_word_start] >> 2 * bits, counts[is_word_start]
    )
    keyed_counts = (
        (hash_ngrams(unigrams, 0), unigram_counts),
        (hash_ngrams(word_starts, 0, gram=ord(" ")), word_start_counts),
        (hash_ngrams(bigrams, 1, 0), bigram_counts),
        (hash_ngrams(trigrams, 0, 2, 1), counts),
    )
    return tuple(map(np.concatenate, zip(*keyed_counts)))


def _encode_characters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense id for each character (0 for non-letters) and the code point of each id."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)
    present = np.zeros(code_points.max() + 1, bool)
    present[code_points] = True
    letters = np.flatnonzero(present & _letter_mask()[: len(present)])
    symbol_ids = np.zeros(len(present), np.min_scalar_type(len(letters)))
    symbol_ids[letters] = np.arange(1, len(letters) + 1)
    return symbol_ids.take(code_points), np.concatenate(([ord(" ")], letters))


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the key and total count for each run of equal keys."""
    run_starts, _ = find_runs(keys)
    return keys[run_starts], np.diff(offsets(counts)[run_starts], append=counts.sum())


def _build_text_profiles(texts: list[bytes], size: int) -> tuple[np.ndarray, ...]:
    """Return (text index, n-gram, rank) arrays for the ``size`` most frequent n-grams per text."""
    text_indices, grams, counts = _count_ngrams(texts, np.arange(len(texts)))
    run_starts, grams_per_text = find_runs(text_indices)
    sort_keys = (
        np.repeat(np.cumsum(np.maximum.reduceat(counts, run_starts)), grams_per_text)
        - counts
    )
    ordered = np.sort(sort_keys << 32 | np.arange(len(text_indices)))
    grams_per_text = np.minimum(grams_per_text, size)
    top_indices = ordered[ranges(run_starts, grams_per_text)] & 0xFFFFFFFF
    return text_indices[top_indices], grams[top_indices], ranges(0, grams_per_text)


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        partial_counts, offset = [], 0
        for texts in iter_text_blocks(batch["text"]):
            languages = batch["lang"].slice(offset, len(texts)).dictionary_encode()
            language_indices, grams, counts = _count_ngrams(
                texts, languages.indices.to_numpy()
            )
            columns = [languages.dictionary.take(language_indices), grams, counts]
            partial_counts.append(pa.table(columns, ["lang", "gram", "count"]))
            offset += len(texts)
        grouped = pa.concat_tables(partial_counts).group_by(
            ["lang", "gram"], use_threads=False
        )
        sums = grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        yield from sums.to_batches()
