"""Detect benchmark contamination in documents by word n-gram overlap."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmere.llm.arrays import ranges
from voltmere.llm.frames import annotate, stored, text_bytes, unique_column_name
from voltmere.llm.words import NOT_ALPHANUMERIC, Words, build_translation_table
from voltmere.llm.wu_manber import PatternSet

_ALPHABET = build_translation_table(NOT_ALPHANUMERIC)
_CONTAMINATION_SCHEMA = "n_words long, hit_words array<long>, item_ids array<string>"


class BenchmarkWindows:
    """Benchmark word windows, grouped by length so short items don't limit every Wu-Manber shift."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window: int) -> None:
        self.item_ids = [item_id for item_id, _ in items]
        item_words = Words([text for _, text in items], _ALPHABET)
        self.item_of_word = item_words.texts()
        lengths = np.minimum(item_words.counts, window)
        self.pattern_sets = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            indices = np.flatnonzero(lengths == length)
            starts = ranges(
                item_words.bounds[indices], item_words.counts[indices] - length + 1
            )
            self.pattern_sets.append(PatternSet(item_words, starts, length))

    def search(self, texts: list[bytes]) -> tuple[np.ndarray, list[list], list[list]]:
        """Return the word count, matched word positions and matched item ids for each text."""
        words = Words(texts, _ALPHABET)
        hits = [set() for _ in texts]
        matched_ids = [set() for _ in texts]
        for patterns in self.pattern_sets:
            for text_index, start, pattern in patterns.occurrences(words):
                hits[text_index].update(range(start, start + patterns.length))
                matched_ids[text_index].add(self.item_ids[self.item_of_word[pattern]])
        return (
            words.counts,
            list(map(sorted, hits)),
            [sorted(ids - {None}) for ids in matched_ids],
        )


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    part_bytes: int = 16 << 20,
) -> DataFrame:
    """Add ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A
    window is ``window`` consecutive words of a ``benchmark`` item (``item_id``, ``text``), or all
    words of a shorter item. ``hit_words`` holds the zero-based positions of words covered by any
    matching window, and ``item_ids`` holds the matched item ids as sorted strings. A document is
    contaminated if it has matches and they cover at least ``min_percent`` of its words.

    Null and empty texts have no words in either input. Duplicate items count once. Items with a
    null id still match but are omitted from ``item_ids``. A row's result depends only on its text.

    The benchmark is broadcast in parts of about ``part_bytes``, one per pass over the documents.
    The documents are never shuffled.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    num_parts = math.ceil(total_bytes / part_bytes)

    def search_part(df: DataFrame, part: int) -> DataFrame:
        part_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_parts)) == part
        ).collect()
        return annotate(
            df, BenchmarkWindows(part_items, window).search, _CONTAMINATION_SCHEMA
        )

    annotated = search_part(docs, 0)
    previous_col = unique_column_name(annotated, "earlier")
    match_cols = ("hit_words", "item_ids")
    for part in range(1, num_parts):
        previous = stored(annotated, "contamination").withColumn(
            previous_col, F.struct(*match_cols)
        )
        merged = {
            name: F.sort_array(F.array_union(name, F.col(previous_col)[name]))
            for name in match_cols
        }
        annotated = search_part(previous, part).withColumns(merged).drop(previous_col)
    hit_count = F.size("hit_words").cast("long")
    meets_threshold = 100 * hit_count >= min_percent * F.col("n_words")
    return annotated.withColumn("contaminated", (hit_count > 0) & meets_threshold)
