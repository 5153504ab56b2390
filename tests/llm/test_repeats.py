"""Tests for building and merging Burrows-Wheeler transforms (BWT) and substring deduplication."""

import os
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
    replace_random_words,
    generate_text,
    read_rows,
)
from voltmere.llm import bwt, queries
from voltmere.llm.anchors import SOURCE_WINDOWS, WindowRouter
from voltmere.llm.repeats import remove_repeats
from voltmere.sources.tables import create_metadata_df

STRINGS = st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes)
SHARDS = st.lists(st.lists(STRINGS, min_size=1, max_size=4), min_size=1, max_size=4)


@given(SHARDS, st.integers(1, 50))
@settings(deadline=None, database=None)
def test_bwt_merge_matches_global_suffix_sort(shards, depth):
    suffixes, transforms = [], [bwt.transform(strings) for strings in shards]
    for strings, transform in zip(shards, transforms):
        shard_suffixes = [
            string[start:] for string in strings for start in range(len(string) + 1)
        ]
        assert transform.positions.tolist() == sorted(
            range(len(shard_suffixes)), key=shard_suffixes.__getitem__
        )
        suffixes += [
            shard_suffixes[position][:depth] for position in transform.positions
        ]
    merged = bwt.merge([transform.preceding for transform in transforms], depth)
    merged_suffixes = [suffixes[row] for row in merged.interleave]
    assert merged_suffixes == sorted(suffixes)
    lcp_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *merged_suffixes], merged_suffixes)
    ]
    assert merged.common.tolist() == lcp_lengths


@given(SHARDS)
@settings(deadline=None, database=None)
def test_full_depth_merge_matches_global_bwt(shards):
    bwt_columns = [bwt.transform(strings).preceding for strings in shards]
    global_bwt = bwt.transform([string for strings in shards for string in strings])
    merged = np.concatenate(bwt_columns)[bwt.merge(bwt_columns, 64).interleave]
    assert merged.tolist() == global_bwt.preceding.tolist()


def generate_repetitive_texts() -> list[str | None]:
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    boilerplate = generate_text(rng, 11)
    long_text = generate_text(rng, SOURCE_WINDOWS // 2)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(rng, long_text, 40),
        "a" * 3000,
        "ab" * 900,
        "é" * 400,
    ]
    texts += [
        f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}"
        for _ in range(60)
    ]
    texts += [
        f"{generate_text(rng, 20)} {boilerplate} {rng.choice(['x', 'y']) * 50}"
        for _ in range(60)
    ]
    texts += [passage] * 5 + [
        passage * 3,
        generate_text(rng, 14) * 30,
        "short",
        "short",
    ]
    digits = "".join(rng.choices("0123456789", k=300))
    texts += [digits, f"<{digits[:99]}>", f"<{digits[100:200]}>", f"<{digits[199:]}>"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("window", "crowd"), [(100, 512), (100, 8), (7, 64)])
def test_removed_spans_match_brute_force_window_scan(spark, window, crowd):
    rows = [(3 * i - 50, text) for i, text in enumerate(generate_repetitive_texts())]
    deduplicated_df = remove_repeats(documents(spark, rows), window, crowd)
    assert collect_by_doc_id(
        deduplicated_df, "spans", "kept"
    ) == plain.remove_duplicate_spans(rows, window)


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(random.Random(2), 100, "abcdef")[:160]
    texts = ["." * 30 + text[:80], text[80:] + "," * 30, text]
    deduplicated_df = remove_repeats(documents(spark, enumerate(texts)))
    assert collect_by_doc_id(deduplicated_df, "spans") == {0: [], 1: [], 2: []}


def test_passage_shared_by_all_sources_does_not_skew_partitions(spark):
    rng = random.Random(3)
    passage = generate_text(rng, 50)
    rows = [
        (source, f"{generate_text(rng, 20)} {passage}".encode())
        for source in range(3000)
    ]
    sources_df = create_metadata_df(spark, rows, "source long, data binary")
    segments_df = WindowRouter(100, 40, 0, crowd=16).pieces(
        sources_df, sum(len(data) for _, data in rows)
    )
    partition_sizes = [
        row["count"] for row in segments_df.groupBy("home").count().collect()
    ]
    assert sum(partition_sizes) >= 3000 and max(partition_sizes) < 200


def test_repeated_spans_query_matches_reference(spark, small_dir):
    rows = read_rows(small_dir, "documents", "doc_id", "text")
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = {
        doc_id: (
            sizes[doc_id],
            sizes[doc_id] - len(retained),
            len(spans),
            plain.sha256(retained),
        )
        for doc_id, (spans, retained) in plain.remove_duplicate_spans(rows, 100).items()
    }
    report_df = queries.repeated_spans(spark, small_dir)
    assert (
        collect_by_doc_id(report_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
