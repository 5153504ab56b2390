"""Score toxicity by matching clauses against a weighted finite-state grammar.

A lexicon assigns each word a class and a strength. The grammar weights each insult or threat by its
clause context, and a text with evidence ``e`` scores ``1 - exp(-e)``. Labelled texts extend the
lexicon: terms (words and stems) correlated with toxicity become insults, with fitted strengths.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmere.llm.abuse_grammar import CLASS_WORDS, Symbol, compute_match_weights
from voltmere.llm.arrays import lookup_sorted, to_list_array, find_runs
from voltmere.llm.frames import annotate, sample_labelled_docs, stored
from voltmere.llm.words import NOT_ALPHANUMERIC, Words, build_translation_table, fold

STEM_BYTES = (4, 5, 6, 7, 8)
BUILT_IN_STRENGTH = 0.7
# Clauses other than the most toxic one are length-normalised, as chance matches accumulate in long
# texts. They have unit weight at TYPICAL_WORDS words, and the length is floored at MIN_WORDS.
TYPICAL_WORDS = 300
MIN_WORDS = 75

_ALPHABET = build_translation_table(NOT_ALPHANUMERIC.translate(None, b"'\""))
_CLAUSE_ENDS = bytes(code in b".!?;\n" for code in range(256))
_BASE_EVIDENCE = 0.005
_EM_ITERATIONS = 200


class Matches(NamedTuple):
    """The text, clause and term indices and the grammar weight of each (word, term) match."""

    texts: np.ndarray
    clauses: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class Clauses:
    """Tokenised texts split at sentence punctuation. ``bounds`` holds each clause's word offset."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.words = Words(
            [fold(text).replace(b'"', b' " ') for text in texts], _ALPHABET
        )
        delimiter_offsets = np.flatnonzero(
            np.frombuffer(self.words.source.translate(_CLAUSE_ENDS), bool)
        )
        self.bounds = np.searchsorted(self.words.starts, delimiter_offsets)

    def terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash of every whole word and every stem."""
        whole_words = (np.arange(len(self.words)), self.words.hashes())
        word_indices, hashes = zip(
            whole_words, *map(self.words.stem_hashes, STEM_BYTES)
        )
        return np.concatenate(word_indices), np.concatenate(hashes)

    def wording(self, clause_index: int) -> str:
        """Return the normalised text of a clause."""
        start, stop = self.bounds[clause_index : clause_index + 2]
        return self.words.phrase(start, stop - start).decode(errors="replace")


@dataclass(frozen=True)
class Lexicon:
    """Sorted term hashes, with the class and strength of each term."""

    terms: np.ndarray
    symbols: np.ndarray
    strengths: np.ndarray

    @classmethod
    def built_in(cls, insults: Sequence[int] | np.ndarray = ()) -> "Lexicon":
        """Build a lexicon from the grammar's vocabulary plus extra ``insults`` at zero strength."""
        words = Words(
            [class_words.encode() for class_words in CLASS_WORDS.values()], _ALPHABET
        )
        hashes = np.append(words.hashes(), np.array(insults, np.uint64))
        classes = np.repeat(
            [*CLASS_WORDS, Symbol.INSULT], [*words.counts, len(insults)]
        )
        terms, first_indices = np.unique(hashes, return_index=True)
        is_abusive = np.isin(classes[first_indices], (Symbol.INSULT, Symbol.VIOLENCE))
        return cls(
            terms,
            classes[first_indices],
            BUILT_IN_STRENGTH * (is_abusive & (first_indices < len(words))),
        )

    def matches(self, clauses: Clauses) -> Matches:
        """Run the grammar on clauses that contain an abusive word, as only those can match."""
        word_indices, hashes = clauses.terms()
        in_lexicon, terms = lookup_sorted(self.terms, hashes)
        word_indices = word_indices[in_lexicon]
        symbols = np.zeros(len(clauses.words), np.int64)
        np.maximum.at(symbols, word_indices, self.symbols[terms])
        abusive_indices = np.flatnonzero(
            (symbols == Symbol.INSULT) | (symbols == Symbol.VIOLENCE)
        )
        weights = np.zeros(len(symbols))
        weights[abusive_indices] = [
            weight
            for end in np.unique(
                np.searchsorted(clauses.bounds, abusive_indices, side="right")
            )
            for weight in compute_match_weights(
                symbols[slice(*clauses.bounds[end - 1 : end + 1])].tolist()
            )
        ]
        word_indices, terms = (
            word_indices[weights[word_indices] > 0],
            terms[weights[word_indices] > 0],
        )
        return Matches(
            np.searchsorted(clauses.words.bounds, word_indices, side="right") - 1,
            np.searchsorted(clauses.bounds, word_indices, side="right") - 1,
            terms,
            weights[word_indices],
        )

    def score(
        self, texts: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, list[str | None]]:
        """Return each text's score, number of matched clauses and most toxic clause."""
        clauses = Clauses(texts)
        matches = self.matches(clauses)
        clause_indices, first_indices, inverse = np.unique(
            matches.clauses, return_index=True, return_inverse=True
        )
        weights = np.bincount(inverse, matches.weights * self.strengths[matches.terms])
        text_indices = matches.texts[first_indices]
        order = np.lexsort((-weights, text_indices))
        max_weights = np.zeros(len(texts))
        worst_clauses = [None] * len(texts)
        for i in order[find_runs(text_indices[order])[0]]:
            max_weights[text_indices[i]] = weights[i]
            worst_clauses[text_indices[i]] = clauses.wording(clause_indices[i])
        remaining_weights = np.bincount(text_indices, weights, len(texts)) - max_weights
        length_norm = np.sqrt(
            np.maximum(clauses.words.counts, MIN_WORDS) / TYPICAL_WORDS
        )
        scores = -np.expm1(-(max_weights + remaining_weights / length_norm))
        return scores, np.bincount(text_indices, minlength=len(texts)), worst_clauses

    def exposures(self, texts: list[bytes]) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each text's matched terms and the total grammar weight of each term."""
        matches = self.matches(Clauses(texts))
        keys, inverse = np.unique(
            matches.texts * len(self.terms) + matches.terms, return_inverse=True
        )
        counts = np.bincount(keys // len(self.terms), minlength=len(texts))
        weight_sums = np.bincount(inverse, matches.weights).astype(float)
        return to_list_array(keys % len(self.terms), counts), to_list_array(
            weight_sums, counts
        )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 2_000,
) -> Lexicon:
    """Extend the built-in lexicon from at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (1: toxic); see ``sample_labelled_docs`` for null and
    duplicate handling. At most ``max_terms`` terms are added, which bounds the data collected and
    broadcast. Returns the built-in lexicon if there are no labels.
    """
    examples_df = stored(sample_labelled_docs(docs, labels, max_examples), "examples")
    lexicon = Lexicon.built_in(_select_toxic_terms(examples_df, max_terms))
    exposures_df = annotate(
        examples_df, lexicon.exposures, "term array<long>, weight array<double>"
    )
    table = exposures_df.select(
        "doc_id", "label", F.inline(F.arrays_zip("term", "weight"))
    ).toArrow()
    sorted_table = table.sort_by([("doc_id", "ascending"), ("term", "ascending")])
    fitted = replace(lexicon, strengths=_fit_strengths(sorted_table, lexicon.strengths))
    keep_mask = (fitted.symbols != Symbol.INSULT) | (fitted.strengths >= _BASE_EVIDENCE)
    return Lexicon(
        fitted.terms[keep_mask], fitted.symbols[keep_mask], fitted.strengths[keep_mask]
    )


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``score`` (0 to 1), ``n_clauses`` (matched) and ``worst_clause``, using only the text.

    Texts with no matches, including null and empty texts, score 0 and have a null ``worst_clause``.
    If several clauses tie for the highest weight, the first is returned.
    """
    return annotate(
        docs, lexicon.score, "score double, n_clauses long, worst_clause string"
    )


def _distinct_terms(texts: list[bytes]) -> tuple[pa.ListArray]:
    clauses = Clauses(texts)
    word_indices, hashes = clauses.terms()
    terms, inverse = np.unique(hashes, return_inverse=True)
    keys = np.sort(clauses.words.texts()[word_indices] << 32 | inverse)
    keys = keys[find_runs(keys)[0]]
    counts = np.bincount(keys >> 32, minlength=len(texts))
    return (to_list_array(terms[keys & 0xFFFFFFFF].view(np.int64), counts),)


def _select_toxic_terms(examples_df: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms whose texts have a toxicity rate well above the base rate."""
    base_rate = examples_df.agg(F.avg("label")).first()[0] or 0.0
    if not 0 < base_rate < 1:
        return np.empty(0, np.uint64)
    toxic_count = F.col("toxic")
    text_count = F.col("texts")
    z_score = (toxic_count - base_rate * text_count) / (
        math.sqrt(base_rate * (1 - base_rate)) * F.sqrt(text_count)
    )
    top_terms = (
        annotate(examples_df, _distinct_terms, "terms array<long>")
        .select(F.explode("terms").alias("term"), "label")
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("texts"))
        .filter((toxic_count >= 2) & (toxic_count >= text_count * math.sqrt(base_rate)))
        .orderBy(z_score.desc(), "term")
        .take(max_terms)
    )
    return np.array([row.term for row in top_terms], np.int64).view(np.uint64)


def _fit_strengths(exposures: pa.Table, priors: np.ndarray) -> np.ndarray:
    """Fit term strengths that maximise the label likelihood, using expectation maximisation.

    A toxic label is attributed proportionally to the text's terms, so terms that merely co-occur
    with real insults lose strength. Each term is smoothed with one pseudo-observation at its prior
    strength.
    """
    doc_ids, labels, terms, weights = (
        column.to_numpy() for column in exposures.columns
    )
    text_indices = np.unique(doc_ids, return_inverse=True)[1]
    exposure = np.bincount(terms, weights, len(priors)) + 1
    strengths = np.maximum(priors, 0.1)
    for _ in range(_EM_ITERATIONS):
        contributions = weights * strengths[terms]
        probabilities = -np.expm1(
            -(np.bincount(text_indices, contributions) + _BASE_EVIDENCE)
        )
        expected_counts = np.bincount(
            terms, labels * contributions / probabilities[text_indices], len(priors)
        )
        strengths = (expected_counts + priors) / exposure
    return strengths
