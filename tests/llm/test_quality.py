"""Tests for k-nearest-neighbour (kNN) quality scoring."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    read_rows,
)
from voltmere.llm import quality, queries
from voltmere.sources.tables import create_metadata_df

LABELS_SCHEMA = "doc_id long, label int"


def generate_quality_text(rng: random.Random, is_high_quality: bool) -> str:
    """Generate synthetic prose, or a low-quality variant that is pipe-delimited or all caps."""
    text = generate_text(rng, rng.randint(20, 60))
    low_quality_variants = [text.replace(" ", " | "), text.upper().replace(" ", "!! ")]
    return text if is_high_quality else rng.choice(low_quality_variants)


def test_blockwise_scores_match_brute_force_weighted_knn(spark):
    rng = random.Random(1)
    texts = [generate_quality_text(rng, i % 3 > 0) for i in range(90)]
    training_rows = list(enumerate(texts + texts[:1] * 9))
    labels = [(doc_id, rng.randrange(2)) for doc_id, _ in training_rows]
    model = quality.fit_knn_model(
        documents(spark, training_rows),
        create_metadata_df(spark, labels, LABELS_SCHEMA),
        k=5,
        dimensions=12,
    )
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                texts[0],
                *(generate_quality_text(rng, i % 2) for i in range(40)),
            ]
        )
    )
    actual = collect_by_doc_id(
        quality.score_quality(documents(spark, rows), model), "score"
    )
    for doc_id, text in rows:
        (embedding,) = model.space.project(quality.count_terms([(text or "").encode()]))
        cosines = [round(float(embedding @ vector), 10) for vector in model.vectors]
        min_similarity = max(sorted(cosines)[-5], 1e-9)
        votes = [
            (c, label) for c, (_, label) in zip(cosines, labels) if c >= min_similarity
        ]
        expected = (
            sum(c * label for c, label in votes) / sum(c for c, _ in votes)
            if votes
            else 0
        )
        assert actual[doc_id] == pytest.approx(expected)


def test_full_rank_projection_preserves_nearest_neighbour():
    texts = [b"red green blue", b"one two three four", b"A | B | C"]
    space = quality.LatentSpace.fit(quality.count_terms(texts), dimensions=64)
    embeddings = space.project(quality.count_terms([b"two three", *texts]))
    assert space.axes.shape[1] == 3
    assert np.argmax(embeddings[1:] @ embeddings[0]) == 1


def test_fit_caps_examples_and_handles_conflicting_or_missing_labels(spark):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (2, "b"), (3, None), (4, "d"), (None, "e")]
    )
    labels_df = create_metadata_df(
        spark, [(1, 0), (1, 1), (2, 0), (3, 1), (4, None), (None, 1)], LABELS_SCHEMA
    )
    assert quality.fit_knn_model(docs, labels_df).labels.tolist() == [1, 0, 1]
    assert len(quality.fit_knn_model(docs, labels_df, max_examples=2).labels) == 2
    empty_model = quality.fit_knn_model(docs, labels_df.limit(0))
    assert {
        row.score for row in quality.score_quality(docs, empty_model).collect()
    } == {0}


def test_held_out_accuracy(spark, medium_dir):
    true_labels = dict(read_rows(medium_dir, "labels", "doc_id", "quality"))
    predictions = collect_by_doc_id(
        queries.quality_scores(spark, medium_dir).filter("held_out"), "predicted"
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predictions[i] == label
                    for i in predictions
                    if true_labels.get(i) == label
                ]
            )
            >= 0.9
        )
