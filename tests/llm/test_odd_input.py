"""Operator and stage contract tests: nulls, duplicates, column name conflicts and empty input."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from voltmere.llm import (
    bpe,
    decontamination,
    language,
    lines,
    minhash,
    quality,
    queries,
    repeats,
    sharding,
    toxicity,
)
from voltmere.sources.tables import create_metadata_df

# The operators' intermediate and output column names, plus a mixed-case and a dotted name.
CONFLICTING_COLUMNS = """
    row key found fields order variant digest node bucket component place part size origin label
    lines staying earlier data offset source score kept shard slot spans n_removed n_words
    contaminated lang_pred decoded leads Item with.dot
""".split()


def make_labels(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))


def round_trip(docs: DataFrame) -> DataFrame:
    vocabulary = queries.default_vocabulary()
    return bpe.decode_tokens(bpe.encode_texts(docs, vocabulary), vocabulary)


# Operator name -> (function, output columns).
OPERATORS = {
    "sharding": (lambda docs: sharding.assign_shards(docs, 4), "shard slot"),
    "lines": (lines.remove_repeated_lines, "text n_lines n_removed"),
    "minhash": (minhash.mark_near_duplicates, "n_shingles component_id kept"),
    "repeats": (repeats.remove_repeats, "spans kept"),
    "bpe": (round_trip, "token_ids decoded"),
    "language": (
        lambda docs: language.identify_languages(docs, language.fit_profiles(docs)),
        "lang_pred score",
    ),
    "toxicity": (
        lambda docs: toxicity.score_toxicity(
            docs, toxicity.fit_lexicon(docs, make_labels(docs))
        ),
        "score n_clauses worst_clause",
    ),
    "quality": (
        lambda docs: quality.score_quality(
            docs, quality.fit_knn_model(docs, make_labels(docs))
        ),
        "score",
    ),
    "contamination": (
        lambda docs: decontamination.mark_contamination(
            docs, docs.filter("doc_id < 9").withColumn("item_id", F.col("doc_id"))
        ),
        "n_words hit_words item_ids contaminated",
    ),
}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def odd_docs(spark) -> DataFrame:
    rng = random.Random(1)
    duplicate_row = (20, generate_text(rng, 60), "aa")
    rows = [(doc_id, text, "aa") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [duplicate_row] * 3 + [
        (21, generate_text(rng, 60), None),
        (21, generate_text(rng, 60), "bb"),
    ]
    rows += [
        (None, duplicate_row[1], "aa"),
        (None, None, None),
        (30, generate_text(rng, 100_000), "aa"),
    ]
    docs = create_metadata_df(spark, rows, "doc_id long, text string, lang string")
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    return docs.withColumns(
        extra_columns | {"tags": F.create_map(F.lit("a"), F.lit(1))}
    )


@pytest.fixture(scope="module")
def outcomes(spark, odd_docs, small_dir):
    """Run all steps concurrently on edge-case and empty input, yielding (schema, rows) futures."""

    def run_step(name: str, docs: DataFrame) -> tuple:
        is_stage = name in STAGES
        result_df = (
            STAGES[name](spark, docs, small_dir)
            if is_stage
            else OPERATORS[name][0](docs)
        )
        return result_df.dtypes, result_df.collect()

    pool = ThreadPoolExecutor(4)
    yield {
        name: [
            pool.submit(run_step, name, docs) for docs in (odd_docs, odd_docs.limit(0))
        ]
        for name in (*OPERATORS, *STAGES)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(outcomes, odd_docs, name):
    (_, rows), output_columns = outcomes[name][0].result(), OPERATORS[name][1].split()
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in odd_docs.collect()
    )
    assert sorted(rows[0].asDict()) == sorted({*odd_docs.columns, *output_columns})
    assert all(
        row[column] == column
        for row in rows
        for column in CONFLICTING_COLUMNS
        if column not in output_columns
    )
    distinct_outputs = {repr(row) for row in rows if row.doc_id == 20}
    assert len(distinct_outputs) == (3 if name == "sharding" else 1)


def test_null_ids_sort_last(outcomes):
    def get_values_by_doc_id(name: str, column: str) -> dict:
        rows = outcomes[name][0].result()[1]
        return {
            row.doc_id: row[column]
            for row in rows
            if row.doc_id in (20, None) and row.lang
        }

    assert get_values_by_doc_id("minhash", "component_id") == {20: 20, None: 20}
    assert get_values_by_doc_id("lines", "n_removed") == {20: 0, None: 1}
    assert {
        i: bool(retained)
        for i, retained in get_values_by_doc_id("repeats", "kept").items()
    } == {20: 1, None: 0}


@pytest.mark.parametrize("name", STAGES)
def test_stage_preserves_passthrough_columns(outcomes, odd_docs, name):
    dtypes, rows = outcomes[name][0].result()
    assert name == "bpe_encoding" or dtypes == odd_docs.dtypes
    assert {20, 21, 30} <= {row.doc_id for row in rows}
    assert all(row[column] == column for row in rows for column in CONFLICTING_COLUMNS)


@pytest.mark.parametrize("name", [*OPERATORS, *STAGES])
def test_empty_input_returns_empty_output_with_same_schema(outcomes, name):
    full_result, empty_result = (future.result() for future in outcomes[name])
    assert empty_result == (full_result[0], [])
