"""Tests for the abusive-clause grammar and toxicity scoring. All insults are synthetic."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    read_rows,
)
from voltmere.llm import queries, toxicity
from voltmere.llm.abuse_grammar import Symbol, build_cascade, grammar
from voltmere.sources.tables import create_metadata_df


def transduce(transducer, symbols):
    state, outputs, path_weight = 0, [], 1.0
    for symbol in symbols:
        state, output, weight = transducer.arcs[state][symbol]
        outputs.append(output)
        path_weight *= weight
    return outputs, path_weight


def score(text: str) -> float:
    return toxicity.Lexicon.built_in().score([text.encode()])[0][0]


@given(st.lists(st.sampled_from(Symbol), max_size=20))
@settings(deadline=None, database=None)
def test_composed_transducer_matches_sequential_application(symbols):
    outputs, weights = symbols, []
    for transducer in build_cascade():
        outputs, weight = transduce(transducer, outputs)
        weights.append(weight)
    assert transduce(grammar(), symbols) == (outputs, pytest.approx(math.prod(weights)))


@pytest.mark.parametrize(
    ("toxic", "harmless"),
    [
        ("You are an idiot.", "You are not an idiot."),
        ("You’re a LOSER", "They wrote that you’re a loser"),
        ("Go away, you moron", "The note read “you moron” in red"),
        ("I will kill you", "I will never kill you"),
        ("I'm going to hurt you", "You can kill the process"),
        ("You are trash", "Thank you. Take out the trash"),
        ("Not rude but you are stupid", "You are not that stupid"),
        ("Sam said so. You clown!", "Sam said you clown"),
        ("idiots like you", "idiots"),
    ],
)
def test_score_depends_on_clause_context(toxic, harmless):
    assert score(harmless) < queries.DECISION_THRESHOLD <= score(toxic)


def test_reports_worst_clause_and_scores_edge_cases_as_zero(spark):
    rows = list(
        enumerate(["Fine day. Not stupid; you utter FOOL! Bye", *EDGE_CASE_TEXTS])
    )
    scored_df = toxicity.score_toxicity(
        documents(spark, rows), toxicity.Lexicon.built_in()
    )
    actual = collect_by_doc_id(scored_df, "score", "n_clauses", "worst_clause")
    assert actual.pop(0)[1:] == (2, "you utter fool")
    assert set(actual.values()) == {(0, 0, None)}


def test_lexicon_learns_insults_and_stems_but_not_cooccurring_words(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(300):
        insult = f"zorgl{rng.choice('aeiou')}x" if doc_id < 40 else ""
        rows.append(
            (doc_id, f"{generate_text(rng, 30)} {insult} {'bystander' * (doc_id < 8)}")
        )
    labels = [(doc_id, int(doc_id < 40)) for doc_id, _ in rows] + [
        (None, 1),
        (50, None),
    ]
    labels_df = create_metadata_df(spark, labels, "doc_id long, label int")
    lexicon = toxicity.fit_lexicon(documents(spark, rows), labels_df)
    scores, _, _ = lexicon.score(
        [b"a zorglax", b"you zorglyx", b"not a zorglax", b"a bystander"]
    )
    assert (scores >= queries.DECISION_THRESHOLD).tolist() == [True, True, False, False]


def test_held_out_precision_and_recall(spark, medium_dir):
    true_labels = dict(read_rows(medium_dir, "labels", "doc_id", "toxic"))
    predictions = collect_by_doc_id(
        queries.toxicity_scores(spark, medium_dir).filter("held_out"), "predicted"
    )
    pairs = [
        (true_labels[doc_id], predictions[doc_id])
        for doc_id in predictions.keys() & true_labels.keys()
    ]
    assert pairs.count((1, 1)) >= 4 * pairs.count((1, 0))
    assert pairs.count((1, 1)) > 9 * pairs.count((0, 1))
