"""Predefined reports that apply each operator to the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Most reports return digests
instead of texts and token lists, so that runs can be compared cheaply.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmere.llm import (
    bpe,
    decontamination,
    language,
    lines,
    minhash,
    quality,
    repeats,
    search,
    sharding,
    toxicity,
)
from voltmere.llm.frames import prepare_session, text_bytes
from voltmere.sources.tables import read_table

NUM_SHARDS = 16
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5
DECISION_THRESHOLD = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"

# Train/test split for each model: (number of folds, held-out fold).
LANGUAGE_FOLD = (3, 1)
TOXICITY_FOLD = (3, 1)
QUALITY_FOLD = (4, 2)


def held_out(n_folds: int, test_fold: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns a row to the test fold; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(test_fold)


def default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.from_file(Path(directory, TOKENIZER_FILE))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 contiguous shards of nearly equal byte size."""
    doc_sizes = _load_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.stored_size().alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
    )
    sharded = sharding.assign_shards(
        doc_sizes, NUM_SHARDS, F.col("size"), ("doc_id", "text_crc32")
    )
    return sharded.select(
        *doc_sizes.columns,
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    cleaned = lines.remove_repeated_lines(_load_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the five others with the highest quantised inner product."""
    vectors = search.quantise(_load_table(spark, data_dir, "embeddings"))
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return search.search_top_k(search.build_index(vectors), queries, NUM_NEIGHBOURS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on two thirds of the documents."""
    docs = _load_table(spark, data_dir, "documents")
    is_held_out = held_out(*LANGUAGE_FOLD)
    predictions = language.identify_languages(
        docs, language.fit_profiles(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 75% Jaccard similarity of their five-word shingles."""
    marked = minhash.mark_near_duplicates(_load_table(spark, data_dir, "documents"))
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing later occurrences of 100-byte substrings."""
    deduplicated = repeats.remove_repeats(_load_table(spark, data_dir, "documents"))
    size = F.octet_length(text_bytes()).cast("long")
    return deduplicated.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        _count("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained on two thirds of the labels."""
    docs = _load_table(spark, data_dir, "documents")
    is_held_out = held_out(*TOXICITY_FOLD)
    lexicon = toxicity.fit_lexicon(
        docs, _load_labels(spark, data_dir, "toxic").filter(~is_held_out)
    )
    return _select_predictions(toxicity.score_toxicity(docs, lexicon), is_held_out)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a k-NN model trained on three quarters of the labels."""
    docs = _load_table(spark, data_dir, "documents")
    is_held_out = held_out(*QUALITY_FOLD)
    model = quality.fit_knn_model(
        docs, _load_labels(spark, data_dir, "quality").filter(~is_held_out)
    )
    return _select_predictions(quality.score_quality(docs, model), is_held_out)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark."""
    marked = decontamination.mark_contamination(
        _load_table(spark, data_dir, "documents"),
        _load_table(spark, data_dir, "benchmark"),
    )
    return marked.select(
        "doc_id",
        "n_words",
        _count("hit_words").alias("n_hit"),
        _count("item_ids").alias("n_items"),
        _array_digest("item_ids").alias("items_sha256"),
        "contaminated",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning token counts and digests."""
    decoded = bpe.encode_and_decode(
        _load_table(spark, data_dir, "documents"), default_vocabulary()
    )
    return decoded.select(
        "doc_id",
        _count("token_ids").alias("n_tokens"),
        _array_digest("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, table_name)


def _load_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return _load_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _select_predictions(scored: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _count(array_col: str) -> Column:
    return F.size(array_col).cast("long")


def _array_digest(array_col: str) -> Column:
    return F.sha2(F.concat_ws(",", F.col(array_col).cast("array<string>")), 256)
