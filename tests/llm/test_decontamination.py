"""Tests for benchmark contamination detection."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    read_rows,
)
from voltmere.llm import queries
from voltmere.llm.decontamination import BenchmarkWindows, mark_contamination
from voltmere.llm.words import Words
from voltmere.sources.tables import create_metadata_df

TEXTS = st.lists(
    st.lists(st.sampled_from("aab"), max_size=150).map(" ".join), max_size=5
)


def assert_search_is_exact(texts: list[str], items: list[str]) -> None:
    windows = BenchmarkWindows(
        [(str(i), item.encode()) for i, item in enumerate(items)], 13
    )
    actual = zip(*windows.search([text.encode() for text in texts]))
    expected = plain.contamination(list(enumerate(texts)), list(enumerate(items)))
    assert list(actual) == [row[:3] for row in expected.values()]


@given(TEXTS, TEXTS)
@settings(deadline=None, database=None)
def test_search_never_skips_a_match(texts, items):
    assert_search_is_exact(texts, items)


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    original_hashes = Words.hashes
    monkeypatch.setattr(
        Words, "hashes", lambda *args: np.zeros_like(original_hashes(*args))
    )
    assert_search_is_exact(["one two three", "two one"], ["two three", "four"])


@pytest.mark.parametrize("part_bytes", [1 << 20, 400])
def test_mark_contamination_matches_brute_force(spark, part_bytes):
    rng = random.Random(1)
    long_words = generate_text(rng, 40).split()
    short_item = generate_text(rng, 13)
    items = [
        (10, " ".join(long_words)),
        (9, " ".join(long_words[5:25])),
        (2, short_item),
        (2, short_item),
        (3, None),
    ]
    items += [(4, "?!"), (5, "Lone"), (6, "ÉCOLE İstanbul"), (None, "nameless item")]
    texts = [
        *EDGE_CASE_TEXTS,
        "a LONE word",
        "a nameless item",
        "école İstanbul",
        "-".join(long_words).upper(),
    ]
    texts += [
        " ".join(long_words[:12]),
        " ".join(long_words[12:30]),
        f"{short_item}, {short_item}",
    ]
    texts += [
        f"{generate_text(rng, 247)} {short_item}",
        f"{generate_text(rng, 248)} {short_item}",
    ]
    texts += [
        f"{generate_text(rng, offset)} {short_item} {generate_text(rng, 9)}"
        for offset in range(70)
    ]
    rows = list(enumerate(texts))
    benchmark_df = create_metadata_df(spark, items, "item_id long, text string")
    flagged_df = mark_contamination(
        documents(spark, rows), benchmark_df, part_bytes=part_bytes
    )
    actual = collect_by_doc_id(
        flagged_df, "n_words", "hit_words", "item_ids", "contaminated"
    )
    assert actual == plain.contamination(rows, items)


def test_empty_benchmark_flags_no_documents(spark):
    benchmark_df = create_metadata_df(spark, [], "item_id long, text string")
    flagged_df = mark_contamination(documents(spark, [(1, "two words")]), benchmark_df)
    assert flagged_df.collect() == [(1, "two words", 2, [], [], False)]


def test_contamination_report_matches_reference_on_sample_data(spark, medium_dir):
    docs = read_rows(medium_dir, "documents", "doc_id", "text")
    items = read_rows(medium_dir, "benchmark", "item_id", "text")
    expected = {
        doc_id: (
            n_words,
            len(hits),
            len(item_ids),
            plain.sha256(",".join(item_ids)),
            is_contaminated,
        )
        for doc_id, (n_words, hits, item_ids, is_contaminated) in plain.contamination(
            docs, items
        ).items()
    }
    report_df = queries.benchmark_contamination(spark, medium_dir)
    assert collect_by_doc_id(report_df, *report_df.columns[1:]) == expected
