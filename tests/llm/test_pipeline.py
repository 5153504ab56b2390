"""Tests for the document-to-token pipeline and the reports' train/test splits."""

import random
import zlib

import pytest

import corpus_pipeline
from tests.llm.corpus import collect_by_doc_id, generate_text
from voltmere.llm import bpe, queries
from voltmere.sources.tables import create_metadata_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, n_chars long"


def write(spark, folder, name, rows, schema):
    create_metadata_df(spark, rows, schema).write.parquet(
        str(folder / f"{name}.parquet")
    )


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = {
        doc_id: f"{generate_text(rng, 80)}\n{generate_text(rng, 80)}"
        for doc_id in range(20)
    }
    footer = generate_text(rng, 9)
    question = generate_text(rng, 30)
    unique_text = generate_text(rng, 50)
    clean_texts[0] += f"\n{footer}"
    dirty_texts = {
        20: "12345 !!!",
        21: None,
        22: "совсем другой язык",
        23: clean_texts[1],
        24: f"{unique_text}\n{footer.upper()}.",
        25: clean_texts[2].replace("\n", " "),
        26: f"{generate_text(rng, 40)} {question}",
    }
    rows = [
        (i, t, "aa" if i < 20 else None, len(t or ""))
        for i, t in (clean_texts | dirty_texts).items()
    ]
    write(spark, tmp_path, "documents", rows, DOCUMENTS_SCHEMA)
    write(spark, tmp_path, "benchmark", [(1, question)], "item_id long, text string")
    result_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    decoded_df = bpe.decode_tokens(result_df, queries.default_vocabulary())
    expected = {
        i: (text, len(text), True)
        for i, text in (clean_texts | {24: unique_text}).items()
    }
    assert collect_by_doc_id(decoded_df, "decoded", "n_chars", "round_trip") == expected


def test_single_document_language_is_recognised_regardless_of_doc_id(spark, tmp_path):
    # Synthetic languages, each using a distinct letter.
    rows = [
        (doc_id, chr(ord("а") + doc_id) * 20, f"lang{doc_id}", 20)
        for doc_id in range(12)
    ]
    docs = create_metadata_df(spark, rows, DOCUMENTS_SCHEMA)
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert sorted(map(tuple, filtered_df.collect())) == rows


@pytest.mark.parametrize(
    ("report", "folds", "fold"),
    [
        (queries.document_languages, 3, 1),
        (queries.toxicity_scores, 3, 1),
        (queries.quality_scores, 4, 2),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, tmp_path, report, folds, fold
):
    rng, results = random.Random(2), []
    texts = [generate_text(rng, 30) + " zorglax" * (doc_id % 2) for doc_id in range(60)]
    is_held_out = [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in range(60)
    ]
    for flip in (0, 1):
        labels = [(doc_id + flip * is_held_out[doc_id]) % 2 for doc_id in range(60)]
        folder = tmp_path / str(flip)
        doc_rows = [(i, texts[i], f"lang{label}", 0) for i, label in enumerate(labels)]
        label_rows = [(i, label, label) for i, label in enumerate(labels)]
        write(spark, folder, "documents", doc_rows, DOCUMENTS_SCHEMA)
        write(
            spark, folder, "labels", label_rows, "doc_id long, quality int, toxic int"
        )
        results.append(sorted(report(spark, str(folder)).collect()))
    assert results[0] == results[1]
    assert [row.held_out for row in results[0]] == is_held_out
