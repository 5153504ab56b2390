"""Tests for exact top-k vector search over a bit-sliced index."""

import math
import random
from pathlib import Path

import duckdb
import numpy as np
import pytest

from tests.compare import assert_same_rows, get_physical_plan
from voltmere.llm import queries, search
from voltmere.llm.bit_slices import BitSlicedIndex, build_bit_slices
from voltmere.sources.tables import create_metadata_df
from voltmere.specs import spec_sql


@pytest.mark.parametrize(
    ("rows", "spread"), [(1, 5), (64, 1), (65, 2), (500, 300), (70, 10**9)]
)
def test_bit_sliced_scores_match_matrix_product(rows, spread):
    rng = np.random.default_rng(rows)
    matrix = rng.integers(-spread, spread + 1, (rows, 7))
    ids = 2 * np.arange(rows)
    index = BitSlicedIndex(
        ids, int(matrix.min()), build_bit_slices(matrix - matrix.min())
    )
    for weights in (*matrix[:20], np.zeros(7, int), np.eye(7, dtype=int)[0] * -8):
        scored = [
            pair
            for pair in zip(ids.tolist(), (matrix @ weights).tolist())
            if pair[0] != 4
        ]
        expected = sorted(scored, key=lambda pair: (-pair[1], pair[0]))[:5]
        assert sorted(index.top(weights, 5, excluded_id=4)) == sorted(expected)


def matches(spark, rows, k=3):
    embeddings_df = create_metadata_df(
        spark, rows, "vec_id long, embedding array<double>"
    )
    vectors_df = search.quantise(
        embeddings_df.selectExpr("*", "1 AS block", "'x' AS vector", "2 AS score")
    )
    index = search.build_index(vectors_df, block_rows=50)
    return search.search_top_k(
        index, vectors_df.filter("vec_id % 10 = 0"), k, block_queries=4
    )


def test_blockwise_search_matches_brute_force(spark):
    rng = random.Random(1)
    rows = [
        (i, [rng.choice([-0.5, -0.001, 0.0, 0.25]) for _ in range(4)])
        for i in range(-40, 160)
    ]
    rows += [
        rows[0],
        rows[1],
        (170, []),
        (171, [9.0]),
        (180, [0.0] * 5 + [3.0]),
        (181, [1.0] * 6),
    ]
    invalid_rows = [
        (None, [9.0]),
        (190, None),
        (200, [9.0, None]),
        (201, [9.0, math.nan]),
    ]
    invalid_rows += [(202, [math.inf]), (203, [1e300])]
    vectors = [(i, tuple(math.floor(256 * x) for x in vector)) for i, vector in rows]
    expected = []
    for query_id, query in {row for row in vectors if row[0] % 10 == 0}:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in vectors
            if i != query_id
        ]
        expected += [
            (query_id, rank, i, -s)
            for rank, (s, i) in enumerate(sorted(scores)[:3], start=1)
        ]
    matches_df = matches(spark, rows + invalid_rows)
    assert_same_rows(matches_df.collect(), expected)
    assert "Cartesian" not in get_physical_plan(
        matches_df
    ) and "NestedLoop" not in get_physical_plan(matches_df)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(0, [1.0])], []), ([(0, [1.0]), (1, [-1.0])], [(0, 1, 1, -65536)])],
)
def test_handles_fewer_than_k_candidates(spark, rows, expected):
    assert matches(spark, rows).collect() == expected


def test_nearest_vectors_query_matches_sql_spec(spark, small_dir):
    with duckdb.connect() as connection:
        path = str(Path(small_dir, "embeddings.parquet"))
        connection.read_parquet(path).create_view("embeddings")
        expected = connection.sql(spec_sql(queries.nearest_vectors)).fetchall()
    assert_same_rows(queries.nearest_vectors(spark, small_dir).collect(), expected)
