"""Score document quality by k-nearest-neighbour voting in a latent semantic space.

A text's terms are its words and word shapes. Shapes distinguish prose from tables, all-caps text
and repeated words in any language. Terms are hashed into a fixed number of columns and weighted by
TF-IDF, and a truncated singular value decomposition of the labelled texts defines the space.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voltmere.llm.arrays import to_list_array, mix64
from voltmere.llm.frames import annotate, sample_labelled_docs
from voltmere.llm.words import WHITE_SPACE, Words, build_translation_table

WORD_COLUMNS = 512
SHAPE_COLUMNS = 512
COLUMNS = WORD_COLUMNS + SHAPE_COLUMNS
# Number of cosine similarities held in memory at a time.
BLOCK_PRODUCTS = 1 << 20
# Cosine similarities within this tolerance are treated as tied.
TOLERANCE = 1e-9

_ALPHABET = build_translation_table(WHITE_SPACE, lower=False)
_LOWERCASE_BYTES = string.ascii_lowercase.encode() + bytes(range(128, 256))
_WORD_SHAPE_TABLE = bytes.maketrans(
    _LOWERCASE_BYTES + string.ascii_uppercase.encode() + string.digits.encode(),
    b"a" * len(_LOWERCASE_BYTES) + b"A" * 26 + b"0" * 10,
)


@dataclass(frozen=True)
class LatentSpace:
    """An LSA projection: per-column IDF weights and the leading right singular vectors."""

    idf: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, dimensions: int) -> "LatentSpace":
        """Fit a truncated SVD of rank at most ``dimensions`` to the TF-IDF-weighted ``counts``."""
        idf = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))) + 1
        weighted = _apply_tf_idf(counts, idf)
        eigenvalues, eigenvectors = np.linalg.eigh(weighted.T @ weighted)
        return cls(
            idf, eigenvectors[:, eigenvalues > TOLERANCE][:, -dimensions:].copy()
        )

    def project(self, counts: np.ndarray) -> np.ndarray:
        """Project term counts to unit vectors. Rows orthogonal to the space become zero vectors."""
        return _normalise_rows(_apply_tf_idf(counts, self.idf) @ self.axes)


@dataclass(frozen=True)
class KnnModel:
    """A classifier that scores a text from its ``k`` nearest labelled unit vectors."""

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray
    k: int

    def score(self, texts: list[bytes]) -> tuple[np.ndarray]:
        """Return each text's weighted vote share for label 1."""
        if not len(self.labels):
            return (np.zeros(len(texts)),)
        queries = self.space.project(count_terms(texts))
        batch_size = max(1, BLOCK_PRODUCTS // len(self.labels))
        scores = [
            self._vote(queries[i : i + batch_size])
            for i in range(0, len(queries), batch_size)
        ]
        return (np.concatenate(scores),)

    def _vote(self, queries: np.ndarray) -> np.ndarray:
        similarities = queries @ self.vectors.T
        kth_index = max(0, len(self.labels) - self.k)
        kth_similarity = np.partition(similarities, kth_index, axis=1)[
            :, kth_index, None
        ]
        flat_idx = np.flatnonzero(
            similarities >= np.maximum(kth_similarity - TOLERANCE, TOLERANCE)
        )
        query_idx, neighbour_idx = np.divmod(flat_idx, len(self.labels))
        weights = similarities[query_idx, neighbour_idx]
        positive_weights = np.bincount(
            query_idx, weights * self.labels[neighbour_idx], len(queries)
        )
        return positive_weights / np.maximum(
            np.bincount(query_idx, weights, len(queries)), TOLERANCE
        )


def fit_knn_model(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 7,
    dimensions: int = 64,
    max_examples: int = 8_000,
) -> KnnModel:
    """Fit a latent space and a k-NN model on at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (1: good); see ``sample_labelled_docs`` for null and
    duplicate handling. Executors reduce each example to ``COLUMNS`` counts, so the amount of data
    collected and later broadcast depends only on ``max_examples``.
    """
    examples = sample_labelled_docs(docs, labels, max_examples)
    with_counts = annotate(examples, _term_count_arrays, "counts array<float>")
    table = with_counts.select("doc_id", "label", "counts").toArrow().sort_by("doc_id")
    counts = table["counts"].combine_chunks().flatten().to_numpy().reshape(-1, COLUMNS)
    space = LatentSpace.fit(counts, dimensions)
    return KnnModel(space, space.project(counts), table["label"].to_numpy(), k)


def score_quality(docs: DataFrame, model: KnnModel) -> DataFrame:
    """Add ``score``: the mean label of a text's nearest neighbours, weighted by cosine similarity.

    Every text is compared with every example. Ties with the ``k``-th nearest neighbour are
    included, and only positive similarities count. A text with no qualifying neighbours, such as a
    null or empty one, scores 0.
    """
    return annotate(docs, model.score, "score double")


def count_terms(texts: list[bytes]) -> np.ndarray:
    """Return hashed word and word-shape counts, with one row per text."""
    words = Words(texts, _ALPHABET)
    hashes, text_idx = words.hashes(), words.texts()
    char_classes = np.frombuffer(words.data.translate(_WORD_SHAPE_TABLE), np.uint8)
    is_repeat = np.zeros(len(words), bool)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    shapes = np.zeros((len(words), 4), np.uint8)
    shapes[:, 0], shapes[:, 1] = (
        char_classes[words.starts],
        char_classes[words.stops - 1],
    )
    shapes[:, 2], shapes[:, 3] = np.frexp(words.stops - words.starts)[1], is_repeat
    shape_hashes = mix64(shapes.view("<u4").ravel().astype(np.uint64))
    columns = np.stack(
        (hashes % WORD_COLUMNS, WORD_COLUMNS + shape_hashes % SHAPE_COLUMNS)
    )
    flat_idx = text_idx * COLUMNS + columns.view(np.int64)
    counts = np.bincount(flat_idx.ravel(), minlength=len(texts) * COLUMNS)
    return counts.reshape(-1, COLUMNS).astype(np.float32)


def _term_count_arrays(texts: list[bytes]) -> tuple[pa.ListArray]:
    return (to_list_array(count_terms(texts).ravel(), [COLUMNS] * len(texts)),)


def _apply_tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Apply square-root TF-IDF, normalising words and shapes separately to weight them equally."""
    weighted = np.sqrt(counts) * idf
    for block in np.hsplit(weighted, [WORD_COLUMNS]):
        block[:] = _normalise_rows(block)
    return weighted


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, norms, out=np.zeros_like(rows), where=norms > TOLERANCE)
