"""Tests that blocking always assigns similar lines to a shared bucket."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.corpus import replace_random_words, generate_text
from voltmere.llm import blocks, sifting

WORDS = st.text("abc", min_size=1, max_size=4)


@given(st.lists(WORDS, min_size=1, max_size=40), st.data())
@settings(deadline=None, database=None, max_examples=500)
def test_lines_share_block_after_arbitrary_edits(left, data):
    right = list(left)
    for _ in range(data.draw(st.integers(0, len(left) // 2))):
        index = data.draw(st.integers(0, len(right)))
        n_deleted = data.draw(st.integers(0, 1))
        right[index : index + n_deleted] = data.draw(st.lists(WORDS, max_size=1))
    max_len = max(len(left), len(right))
    similarity = 100 * (max_len - plain.levenshtein(left, right)) // max_len
    line_ids, hashes = blocks.select_blocks(
        [" ".join(words).encode() for words in (left, right)], similarity
    )
    assert set(hashes[line_ids == 0]) & set(hashes[line_ids == 1])


def test_similar_lines_share_bucket_within_and_across_partitions(spark):
    rng = random.Random(1)
    original = generate_text(rng, 20)
    # Synthetic near duplicates, each with 20% of the words replaced.
    texts = [
        original,
        *(replace_random_words(rng, original, 4) for _ in range(11)),
        generate_text(rng, 20),
    ]
    rdd = spark.sparkContext.parallelize(
        [(i, t.encode(), 20) for i, t in enumerate(texts)], 3
    )
    lines_df = spark.createDataFrame(rdd, "node long, text binary, size long")
    members = blocks.find_shared_blocks(lines_df, 80).collect()
    buckets = {row.bucket for row in members if row.node == 0}
    assert {row.node for row in members if row.bucket in buckets} == set(range(12))


def make_lines_df(spark, texts: list[str]):
    rows = [(node, text.encode(), len(text.split())) for node, text in enumerate(texts)]
    rdd = spark.sparkContext.parallelize(rows, 2)
    return spark.createDataFrame(rdd, "node long, text binary, size long")


def make_unique_words(prefix: str, n_words: int) -> str:
    """Return ``n_words`` distinct synthetic words, separated by spaces."""
    return " ".join(f"{prefix}w{i}" for i in range(n_words))


def test_near_duplicates_share_one_bucket_and_common_phrase_yields_no_candidates(spark):
    phrase_lines = [
        f"{make_unique_words(f'q{n}', 45)} {make_unique_words('phrase', 8)}"
        for n in range(50)
    ]
    texts = [make_unique_words("a", 200), *phrase_lines, make_unique_words("a", 199)]
    members = blocks.find_shared_blocks(make_lines_df(spark, texts), 80).collect()
    assert sorted(row.node for row in members) == [0, 51]
    assert len({row.bucket for row in members}) == 1


def test_similar_lines_share_bucket_when_repeated_blocks_exceed_page_size(spark):
    texts = [
        make_unique_words("a", 400_000),
        make_unique_words("a", 399_000),
        make_unique_words("b", 9),
        make_unique_words("c", 9),
    ]
    members = blocks.find_shared_blocks(make_lines_df(spark, texts), 95).collect()
    buckets = {row.bucket for row in members if row.node == 0}
    assert {row.node for row in members if row.bucket in buckets} == {0, 1}


def test_refine_buckets_separates_lines_sharing_only_a_passage(spark):
    suffixes = [("a", 30), ("b", 30), ("c", 30), ("a", 18), ("b", 29)]
    lines_df = make_lines_df(
        spark,
        [
            f"{make_unique_words('passage', 30)} {make_unique_words(*suffix)}"
            for suffix in suffixes
        ],
    )
    members_df, _ = sifting.refine_buckets(
        lines_df.selectExpr("7L AS bucket", "node"), lines_df, 80
    )
    assert sorted(members_df.collect()) == [(0, 0), (0, 3), (1, 1), (1, 4)]


def test_refine_buckets_pairs_adjacent_lines_in_similarity_chain(spark):
    lines_df = make_lines_df(
        spark, [make_unique_words("a", size) for size in (40, 49, 60, 74)]
    )
    members_df, _ = sifting.refine_buckets(
        lines_df.selectExpr("7L AS bucket", "node"), lines_df, 80
    )
    buckets = members_df.toPandas().groupby("bucket")["node"].apply(sorted)
    assert sorted(buckets) == [[0, 1], [0, 1, 2, 3], [1, 2], [2, 3]]
