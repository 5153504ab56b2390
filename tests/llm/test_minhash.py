"""Tests for MinHash near-duplicate detection."""

import random

import numpy as np

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_text,
    read_rows,
)
from voltmere.llm import minhash, queries

COLUMNS = ("n_shingles", "component_id", "kept")


def test_signature_values_are_minima_of_shifted_permutation():
    hasher = minhash.CirculantMinHash(bands=3, band_rows=2)
    hashes, sizes = hasher.shingle_hashes(
        [b"", generate_text(random.Random(1), 30).encode()]
    )
    permuted = minhash.permute(
        (hashes >> 32).astype(np.uint32), minhash.INITIAL_MULTIPLIERS
    ).tolist()
    shifted = [[(value - shift) % 2**32 for value in permuted] for shift in range(1, 7)]
    expected = minhash.permute(
        np.array(shifted, np.uint32), minhash.CIRCULANT_MULTIPLIERS
    ).min(axis=1)
    assert hasher.signatures(hashes, sizes).ravel().tolist() == expected.tolist()


def test_signature_and_band_collision_rates_follow_jaccard_similarity():
    rng = random.Random(2)
    hasher = minhash.CirculantMinHash()
    collisions = []
    for _ in range(300):
        words = [str(rng.random()) for _ in range(84)]
        texts = [" ".join(doc_words).encode() for doc_words in (words, words[:64])]
        signatures = hasher.signatures(*hasher.shingle_hashes(texts))
        collisions.append(signatures[:, 0] == signatures[:, 1])
    band_collisions = np.reshape(collisions, (-1, hasher.bands, hasher.band_rows)).all(
        axis=2
    )
    assert abs(np.mean(collisions) - 0.75) < 0.01
    assert abs(band_collisions.mean() - 0.75**hasher.band_rows) < 0.02
    assert band_collisions.any(axis=1).all()


def test_duplicate_groups_match_brute_force(spark):
    rng = random.Random(3)
    base = generate_text(rng, 200)
    passage = generate_text(rng, 100)
    words = [f"w{i}" for i in range(104)]
    chain = [generate_text(rng, 150)]
    while len(chain) < 12:
        chain.append(replace_random_words(rng, chain[-1], 3))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        "Two Words",
        "two\n words",
        "two words more",
    ]
    texts += [base] * 30 + [
        replace_random_words(rng, base, rng.randint(1, 8)) for _ in range(80)
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 60))}" for _ in range(120)]
    # The second text has exactly 75% of the first text's shingles; the third has 74%.
    texts += [" ".join(words), " ".join(words[:79]), " ".join(words[-78:])]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-5))
    marked_df = minhash.mark_near_duplicates(documents(spark, rows))
    assert collect_by_doc_id(marked_df, *COLUMNS) == plain.find_near_duplicates(rows)


def test_documents_just_below_threshold_avoid_all_pairs_comparison(spark, pairs_tested):
    template = " ".join(f"w{i}" for i in range(86))
    rows = [
        (n, template + "".join(f" {n}-{i}" for i in range(18))) for n in range(1000)
    ]
    assert set(
        collect_by_doc_id(
            minhash.mark_near_duplicates(documents(spark, rows)), "kept"
        ).values()
    ) == {1}
    assert len(rows) < sum(pairs_tested) < 20 * len(rows)


def test_variants_near_threshold_match_brute_force_with_few_comparisons(
    spark, pairs_tested
):
    rng = random.Random(5)
    base = generate_text(rng, 134).split()
    # Shingle counts fall on both sides of 128, where the bitmap length doubles.
    rows = [
        (n, replace_random_words(rng, " ".join(base[: -rng.randint(1, 4)]), 3))
        for n in range(600)
    ]
    expected = plain.find_near_duplicates(rows)
    assert (
        collect_by_doc_id(
            minhash.mark_near_duplicates(documents(spark, rows)), *COLUMNS
        )
        == expected
    )
    assert 50 < sum(is_kept for _, _, is_kept in expected.values()) < 550
    assert sum(pairs_tested) < 20 * len(rows)


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rng = random.Random(4)
    first, second, third = (generate_text(rng, 200) for _ in range(3))
    rows = [
        (2, first),
        (2, first),
        (5, replace_random_words(rng, first, 1)),
        (None, first),
        (2, second),
    ]
    rows += [(None, third), (None, third), (7, None), (8, None)]
    deduplicated_rows = minhash.drop_near_duplicates(documents(spark, rows)).collect()
    assert len(deduplicated_rows) == 5
    assert set(deduplicated_rows) == {
        (2, first),
        (2, second),
        (None, third),
        (7, None),
        (8, None),
    }


def test_near_duplicates_query_matches_reference(spark, small_dir):
    expected = plain.find_near_duplicates(
        read_rows(small_dir, "documents", "doc_id", "text")
    )
    assert (
        collect_by_doc_id(queries.near_duplicates(spark, small_dir), *COLUMNS)
        == expected
    )
    assert not all(is_kept for _, _, is_kept in expected.values())
