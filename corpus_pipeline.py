"""Corpus preprocessing pipeline: language ID, deduplication, decontamination and tokenization.

Each stage consumes the output of the previous one. All stages but the last preserve the input
columns, including any extra ones, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmere.llm import bpe, decontamination, language, lines, minhash
from voltmere.llm.frames import prepare_session, stored
from voltmere.llm.queries import default_vocabulary
from voltmere.sources.tables import read_table

# Texts scoring below this threshold share almost no n-grams with any fitted language profile.
MIN_LANGUAGE_SCORE = 0.1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language in the corpus.

    Profiles are fitted on the input's ``lang`` labels. Documents with a null ``lang`` are excluded
    from fitting but still scored. If there is no usable training data, all documents are dropped.
    """
    prepare_session(spark)
    profiles = language.fit_profiles(docs)
    scored_df = language.identify_languages(_nest_row_columns(docs), profiles)
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one line from each group of near-duplicate lines and update ``n_chars``.

    Documents with every line removed are dropped. Documents with no lines removed, including null
    and empty ones, are returned unchanged. Duplicate rows are treated identically.
    """
    prepare_session(spark)
    deduped_df = lines.remove_repeated_lines(_nest_row_columns(docs))
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    row = F.when(F.col("n_removed") > 0, updated_row).otherwise(F.col("row"))
    retained_df = deduped_df.filter("n_removed = 0 OR n_removed < n_lines")
    return retained_df.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster and drop duplicate rows.

    Null and empty texts are never clustered and are retained.
    """
    prepare_session(spark)
    return minhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null texts are retained."""
    prepare_session(spark)
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    flagged_df = decontamination.mark_contamination(
        _nest_row_columns(docs), benchmark_df
    )
    return flagged_df.filter(~F.col("contaminated")).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``round_trip`` flag.

    ``round_trip`` is true if the ids decode to the input. Null text is encoded as an empty string.
    """
    prepare_session(spark)
    vocabulary = default_vocabulary()
    tokenized_df = bpe.encode_and_decode(_nest_row_columns(docs), vocabulary)
    row = (
        F.col("row")
        .withField("token_ids", F.col("token_ids"))
        .withField("n_tokens", F.size("token_ids").cast("long"))
        .withField("round_trip", F.col("decoded") == F.coalesce("text", F.lit("")))
        .dropFields("text")
    )
    return tokenized_df.select(row.alias("row")).select("row.*")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _nest_row_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``row`` struct that protects columns from overwrites."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
