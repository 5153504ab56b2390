"""Tests for language identification."""

import random
import sys
import tracemalloc
from collections import Counter
from functools import reduce
from itertools import groupby

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    read_rows,
)
from voltmere.llm import language, queries
from voltmere.sources.tables import create_metadata_df

# Syllables for three synthetic languages.
LANGUAGES = {
    "aa": "ka ki ko ta ti".split(),
    "bb": "Ün ör eß än".split(),
    "cc": "да но ли ты".split(),
}
SIZE = 40


def build_ngram_profile(texts: list[str | None]) -> dict[int, int]:
    counts = Counter()
    for is_word, letters in groupby(" ".join(filter(None, texts)).lower(), str.isalpha):
        word = f" {''.join(letters)} " if is_word else ""
        ngrams = (word[i : i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1))
        counts.update(encode_ngram(ngram) for ngram in ngrams if ngram != " ")
    top_ngrams = sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:SIZE]
    return {ngram: rank for rank, ngram in enumerate(top_ngrams)}


def encode_ngram(ngram: str) -> int:
    encoded = reduce(lambda acc, code: acc * language.GRAM_BASE + code, map(ord, ngram))
    return encoded % 2**language.GRAM_BITS


def test_predictions_match_reference_out_of_place_distance(spark):
    rng = random.Random(1)
    train_rows = [
        (lang, generate_text(rng, 50, syllables))
        for lang, syllables in LANGUAGES.items()
        for _ in range(9)
    ]
    train_rows += [("twin", text) for lang, text in train_rows if lang == "aa"]
    null_rows = [(None, "zzz"), ("aa", None)]
    train_df = create_metadata_df(
        spark, train_rows + null_rows, "lang string, text string"
    )
    profiles = {
        lang: build_ngram_profile([t for label, t in train_rows if label == lang])
        for lang, _ in train_rows
    }
    texts = [
        generate_text(rng, rng.randint(1, 40), syllables)
        for syllables in [*LANGUAGES.values()] * 10
    ]
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *texts, " ".join(texts[:2]), generate_text(rng, 120_000)]
        )
    )
    fitted_profiles = language.fit_profiles(train_df, SIZE)
    scored_df = language.identify_languages(documents(spark, rows), fitted_profiles)
    actual = collect_by_doc_id(scored_df, "lang_pred", "score")
    for doc_id, text in rows:
        doc_profile = build_ngram_profile([text])
        distance, lang = min(
            (
                sum(
                    abs(ranks[g] - r) if g in ranks else SIZE
                    for g, r in doc_profile.items()
                ),
                lang,
            )
            for lang, ranks in profiles.items()
        )
        expected = (
            (lang, pytest.approx(1 - distance / SIZE / len(doc_profile)))
            if doc_profile
            else ("und", 0)
        )
        assert actual[doc_id] == expected


def test_identifies_texts_with_large_alphabets():
    rng = random.Random(2)
    texts = [
        generate_text(rng, 3000, [chr(start + i) for i in range(3000)])
        for start in (0x4E00, 0x20000)
    ]
    ngrams = {
        lang: list(build_ngram_profile([text])) for lang, text in zip("ab", texts)
    }
    langs, scores = language.LanguageProfiles(ngrams, SIZE).identify(
        [t.encode() for t in texts]
    )
    assert (langs, list(scores)) == (["a", "b"], [1, 1])


def test_identifies_text_with_all_unicode_letters_after_many_letterless_texts():
    letters = "".join(filter(str.isalpha, map(chr, range(sys.maxunicode + 1))))
    profiles = language.LanguageProfiles(
        {"all": list(build_ngram_profile([letters]))}, SIZE
    )
    langs, scores = profiles.identify([b"?"] * 2000 + [letters.encode()])
    assert (langs, list(scores)) == (["und"] * 2000 + ["all"], [0] * 2000 + [1])
    assert profiles.identify([b""]) == (["und"], 0)


def test_peak_memory_per_character_is_bounded():
    text = generate_text(random.Random(3), 40_000, LANGUAGES["aa"]).encode()
    profiles = language.LanguageProfiles(
        {"aa": list(build_ngram_profile([text.decode()]))}, SIZE
    )
    assert profiles.identify([text]) == (["aa"], 1)
    tracemalloc.start()
    profiles.identify([text])
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 30 * len(text)


def test_returns_undetermined_without_labeled_training_data(spark):
    unlabeled_df = create_metadata_df(
        spark, [(None, "some words")], "lang string, text string"
    )
    docs = documents(spark, [(1, "some words")])
    scored_df = language.identify_languages(docs, language.fit_profiles(unlabeled_df))
    assert collect_by_doc_id(scored_df, "lang_pred", "score") == {1: ("und", 0)}


def test_held_out_accuracy(spark, medium_dir):
    labels = dict(read_rows(medium_dir, "documents", "doc_id", "lang"))
    predictions = collect_by_doc_id(
        queries.document_languages(spark, medium_dir).filter("held_out"), "lang_pred"
    )
    assert len(predictions) > 250
    assert sum(
        labels[doc_id] == lang for doc_id, lang in predictions.items()
    ) >= 0.98 * len(predictions)
