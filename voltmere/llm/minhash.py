"""Detect near-duplicate documents with circulant MinHash, LSH banding and exact Jaccard similarity.

Two permutations of the 32-bit integers generate the whole signature (Li and Li, "C-MinHash", 2022):
the first is applied once to a document's shingle hashes, and signature value ``k`` is their minimum
under the second, circularly shifted by ``k`` positions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmere.llm.arrays import change_mask, to_list_array, mix64, offsets, ranges
from voltmere.llm.components import with_component
from voltmere.llm.frames import (
    annotate,
    join_annotations,
    document_keys,
    select_keyed_texts,
    stored,
    text_digest,
)
from voltmere.llm.linking import linked_groups
from voltmere.llm.overlap import OverlapFilter
from voltmere.llm.words import WHITE_SPACE, Words, build_translation_table

Count = int | Column

_ALPHABET = build_translation_table(WHITE_SPACE)

# Each tuple of odd multipliers defines one permutation.
INITIAL_MULTIPLIERS = (0x7FEB352D, 0x846CA68B)
CIRCULANT_MULTIPLIERS = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)


def permute(values: np.ndarray, multipliers: tuple[int, ...]) -> np.ndarray:
    """Apply a permutation of the 32-bit integers, computed without a lookup table."""
    permuted = values * np.uint32(multipliers[0])
    for multiplier in multipliers[1:]:
        permuted ^= permuted >> 16
        permuted *= np.uint32(multiplier)
    return permuted


@dataclass(frozen=True)
class CirculantMinHash:
    """Similarity criteria and MinHash signatures for near-duplicate detection.

    Text is split on ASCII whitespace, with A-Z lower-cased. A document's shingles are its distinct
    n-grams of ``words`` words; a shorter document forms a single shingle. Two documents are linked
    if their Jaccard similarity is at least ``min_percent``. With the default bands, the false
    negative rate is 2 in a million at exactly 75% similarity and 5 in a billion at 80%.
    """

    words: int = 5
    min_percent: int = 75
    bands: int = 48
    band_rows: int = 5

    def shingle_hashes(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes, flattened, and the count per text."""
        words = Words(texts, _ALPHABET)
        padding = self.words - 1
        starts = offsets(words.counts + padding)
        padded_hashes = np.zeros(starts[-1] + padding, np.uint64)
        padded_hashes[ranges(starts[:-1], words.counts)] = words.hashes()
        hashes = padded_hashes
        for shift in range(1, self.words):
            hashes = mix64(hashes[:-1]) + padded_hashes[shift:]
        counts = np.maximum(words.counts - padding, words.counts > 0)
        sorted_hashes = (
            np.sort(hashes[start : start + count])
            for start, count in zip(starts, counts)
        )
        hash_sets = [
            text_hashes[change_mask(text_hashes)] for text_hashes in sorted_hashes
        ]
        return np.concatenate(hash_sets), np.array(
            [len(hash_set) for hash_set in hash_sets]
        )

    def signatures(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the signature matrix, with one column per non-empty shingle set."""
        permuted = permute((hashes >> 32).astype(np.uint32), INITIAL_MULTIPLIERS)
        starts = offsets(sizes)[:-1][sizes > 0]
        shifts = np.arange(1, self.bands * self.band_rows + 1, dtype=np.uint32)
        return np.array(
            [
                np.minimum.reduceat(
                    permute(permuted - k, CIRCULANT_MULTIPLIERS), starts
                )
                for k in shifts
            ]
        )

    def buckets(self, texts: list[bytes]) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's shingle count and one LSH bucket key per signature band."""
        hashes, sizes = self.shingle_hashes(texts)
        signatures = self.signatures(hashes, sizes)
        keys = np.arange(self.bands, dtype=np.uint64)[:, None]
        for row in range(self.band_rows):
            keys = mix64(keys) + signatures[row :: self.band_rows]
        return sizes, to_list_array(
            keys.T.ravel().view(np.int64), self.bands * (sizes > 0)
        )

    def linked(self, left: bytes, right: bytes) -> bool:
        """Check the Jaccard threshold exactly, using the shingles rather than their hashes."""
        left_shingles = self._shingles(left)
        right_shingles = self._shingles(right)
        return self.suffices(
            len(left_shingles & right_shingles), len(left_shingles), len(right_shingles)
        )

    def suffices(self, n_shared: Count, first: Count, second: Count) -> bool | Column:
        """Check the Jaccard threshold given the intersection size and the sizes of both sets."""
        return 100 * n_shared >= self.min_percent * (first + second - n_shared)

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Keep the rows whose ``left`` and ``right`` items are near duplicates."""

        @F.arrow_udf("boolean")
        def is_near_duplicate(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    self.linked(a.as_py(), b.as_py())
                    for a, b in zip(left_texts, right_texts)
                ]
            )

        return pairs.filter(
            is_near_duplicate.asNondeterministic()("left.text", "right.text")
        )

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[shift:] for shift in range(min(self.words, len(words)))))
        )


DEFAULT_METHOD = CirculantMinHash()


def mark_near_duplicates(
    docs: DataFrame, method: CirculantMinHash = DEFAULT_METHOD
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's smallest id) and ``kept``.

    ``kept`` is true when ``doc_id`` equals ``component_id``. A text without words, such as a null
    or empty one, matches nothing. Duplicate rows get the same result. Null ids sort last, so
    ``component_id`` is null only if every id in the group is null.

    Identical texts are deduplicated before banding, and ``linked_groups`` bounds the work for the
    rest, so runtime is linear in the size of a duplicate group.
    """
    annotations = _mark_group_representatives(docs, method).drop("leads")
    marked = join_annotations(docs, annotations, **document_keys())
    return marked.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, method: CirculantMinHash = DEFAULT_METHOD
) -> DataFrame:
    """Keep exactly one row per ``mark_near_duplicates`` group, even with duplicate rows or ids."""
    keys = document_keys()
    representatives = _mark_group_representatives(docs, method).filter("leads")
    keyed_docs = docs.select(
        F.struct("*").alias("row"), *(key.alias(name) for name, key in keys.items())
    )
    return (
        keyed_docs.dropDuplicates(list(keys))
        .join(representatives, list(keys))
        .select("row.*")
    )


def _mark_group_representatives(docs: DataFrame, method: CirculantMinHash) -> DataFrame:
    """Return each distinct document's shingle count, component id and representative flag."""
    texts = select_keyed_texts(docs)
    sort_key = F.struct("order", "variant", "doc_id").alias("place")
    signatures = annotate(texts, method.buckets, "n_shingles long, buckets array<long>")
    signatures = stored(
        signatures.select(
            sort_key, text_digest().alias("digest"), "n_shingles", "buckets"
        ),
        "signatures",
    )
    nodes = stored(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("place").alias("first"), F.any_value("buckets").alias("buckets"))
        .withColumn("node", F.monotonically_increasing_id()),
        "texts",
    )

    def fetch_items(node_ids: DataFrame) -> DataFrame:
        node_keys = nodes.join(node_ids, "node").select(
            "node", "first.order", "first.variant"
        )
        node_texts = texts.join(node_keys, ["order", "variant"])
        item = F.struct(F.col("text").cast("binary").alias("text"))
        return node_texts.groupBy("node").agg(F.any_value(item).alias("item"))

    members = nodes.select(F.explode("buckets").alias("bucket"), "node")
    overlap = OverlapFilter(method.shingle_hashes, method.suffices)
    grouped = with_component(
        nodes, linked_groups(members, fetch_items, method.verify, overlap)
    )
    representatives = stored(
        grouped.groupBy("component").agg(F.min("first").alias("leader")), "leaders"
    )
    representative_by_digest = grouped.join(representatives, "component").select(
        "digest", "leader"
    )
    representative = F.coalesce("leader", "place")
    return (
        signatures.select("place", "digest", "n_shingles")
        .distinct()
        .join(representative_by_digest, "digest", "left")
        .select(
            "place.order",
            "place.variant",
            "n_shingles",
            representative["doc_id"].alias("component_id"),
            (representative == F.col("place")).alias("leads"),
        )
    )
