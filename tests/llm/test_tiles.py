"""Tests that tiled matching resolves split line buckets within tasks without missing matches."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_text,
)
from voltmere.llm import frames, lines
from voltmere.llm.edits import edit_distance
from voltmere.llm.linking import linked_groups
from voltmere.llm.tiles import TiledMatcher
from voltmere.sources.tables import create_metadata_df


def make_items_df(spark, texts: list[str]):
    texts_df = create_metadata_df(spark, enumerate(texts), "node long, text string")
    item = F.struct(
        F.col("text").cast("binary").alias("text"), F.lit(False).alias("is_spelled")
    )
    return texts_df.select("node", item.alias("item"))


def generate_similar_lines(
    rng: random.Random, num_words: int, num_lines: int
) -> list[str]:
    """Generate small-vocabulary lines, each by editing about 20% of an earlier line's words."""
    variants = [rng.choices("abcdefgh", k=num_words)]
    while len(variants) < num_lines:
        words = list(rng.choice(variants))
        for _ in range(num_words // 5 + rng.randint(0, 2)):
            position, (num_deleted, num_inserted) = rng.randrange(
                num_words
            ), rng.choice([(0, 1), (1, 0), (1, 1)])
            words[position : position + num_deleted] = rng.choices(
                "abcdefghijkl", k=num_inserted
            )
        variants.append(words or ["a"])
    return [" ".join(words) for words in variants]


@pytest.mark.parametrize("stripe_lines", [30, 1000])
def test_tiled_components_match_brute_force(spark, stripe_lines):
    rng = random.Random(1)
    texts = ["unlike any other", *(generate_text(rng, 12) for _ in range(40))]
    texts += [
        text
        for num_words in (5, 10, 25, 60)
        for text in generate_similar_lines(rng, num_words, 60)
    ]
    pairs = combinations(enumerate(map(str.split, texts)), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if 5 * edit_distance(a, b) <= max(len(a), len(b))
    ]
    component_ids = plain.components(range(len(texts)), edges)
    expected = {
        node: component_id
        for node, component_id in component_ids.items()
        if node != component_id
    }
    assert 50 < len(expected) < 200

    items_df = make_items_df(spark, texts)
    members_df = items_df.selectExpr("7L AS bucket", "node")
    matcher = TiledMatcher(80, stripe_lines)
    components_df = linked_groups(
        members_df,
        lambda _: items_df,
        lambda candidates_df: candidates_df.limit(0),
        matcher,
    )
    assert dict(components_df.collect()) == expected


def test_first_stripe_connects_near_duplicates_with_few_edges(spark):
    rng = random.Random(2)
    original = generate_text(rng, 30)
    items_df = make_items_df(
        spark, [replace_random_words(rng, original, 2) for _ in range(1000)]
    )
    members_df = items_df.selectExpr(
        "7L AS bucket", "node", "node AS component", "node > 0 is_outsider"
    )
    matcher = TiledMatcher(80, 50)
    edges = matcher.first_links(matcher.deal(members_df, items_df))[0].collect()
    assert set(plain.components(range(1000), edges).values()) == {0}
    assert len(edges) < 2500


def test_shared_passage_does_not_materialize_one_row_per_word(spark, monkeypatch):
    materialize, row_counts = frames.materialize, []

    def materialize_and_count(*args):
        df = materialize(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(frames, "materialize", materialize_and_count)
    # Synthetic lines that share 75% of their words.
    passage = generate_text(random.Random(3), 90)
    rows = [
        (n, " ".join([passage, *(f"u{n}w{i}" for i in range(30))])) for n in range(2500)
    ]
    deduplicated_df = lines.remove_repeated_lines(documents(spark, rows))
    assert set(collect_by_doc_id(deduplicated_df, "n_removed").values()) == {0}
    assert max(row_counts) < 10 * len(rows)
