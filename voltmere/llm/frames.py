"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voltmere.llm.arrays import batch_by_size
from voltmere.workspace import materialize, ship_library

# Process texts in blocks of about this size so their arrays fit in the CPU cache.
BLOCK_BYTES = 1 << 18
BATCH_BYTES = 8 * BLOCK_BYTES
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_BYTES = 128
_MAX_ID = (1 << 63) - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Annotator = Callable[[list[bytes]], Sequence]


def prepare_session(spark: SparkSession) -> None:
    """Ship the library and cap Arrow batches at ``BATCH_BYTES`` unless a limit is already set.

    By default, Spark sends up to 10,000 whole documents to Python per batch. The JVM and Python
    each hold several off-heap copies of a batch, and their allocators retain that memory.
    """
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def text_digest() -> Column:
    """Return the SHA-256 digest of ``text``, truncated to 16 bytes."""
    return F.substring(F.unhex(F.sha2(text_bytes(), 256)), 1, 16)


def id_sort_key() -> Column:
    """Return ``doc_id`` as a non-null numeric sort key that orders null ids last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))


def document_keys() -> dict[str, Column]:
    """Return a document's composite key: its id and a hash distinguishing texts with that id."""
    return {
        "order": id_sort_key(),
        "variant": F.xxhash64("text", F.col("doc_id").isNull()),
    }


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and the ``document_keys`` columns."""
    return docs.select("doc_id", "text").withColumns(document_keys())


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Return a column name that doesn't collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def iter_text_blocks(
    texts: pa.Array, limit: int = BLOCK_BYTES
) -> Iterator[list[bytes]]:
    """Batch a non-null binary column into blocks of about ``limit`` bytes, keeping texts whole."""
    return batch_by_size(
        (text.as_py() for text in texts), limit, lambda text: len(text) + _ROW_BYTES
    )


def annotate(docs: DataFrame, annotator: Annotator, schema: str) -> DataFrame:
    """Apply ``annotator`` to each block of texts and add its output as the ``schema`` columns.

    ``annotator`` is broadcast along with its model, so the caller must bound the model's size.
    Only the texts are sent to Python, and no shuffle is needed.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    broadcast_annotator = docs.sparkSession.sparkContext.broadcast(annotator)

    @F.arrow_udf(spark_schema)
    def annotate_batch(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(list(broadcast_annotator.value(b)), schema=arrow_schema)
            for b in iter_text_blocks(texts)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for a filter on its result.
    return with_struct_fields(
        docs, annotate_batch.asNondeterministic()(text_bytes()), spark_schema.names
    )


def join_annotations(
    docs: DataFrame, annotations: DataFrame, **keys: Column
) -> DataFrame:
    """Left join ``annotations`` on ``keys`` and add its non-key columns, null where unmatched."""
    key_col = unique_column_name(docs, "key")
    annotation_col = unique_column_name(docs, "found")
    keyed = docs.withColumn(
        key_col, F.struct(*(value.alias(name) for name, value in keys.items()))
    )
    conditions = [F.col(key_col)[name] == F.col(annotation_col)[name] for name in keys]
    joined = keyed.join(
        annotations.select(F.struct("*").alias(annotation_col)), conditions, "left"
    )
    value_cols = [name for name in annotations.columns if name not in keys]
    return with_struct_fields(joined, F.col(annotation_col), value_cols).drop(
        key_col, annotation_col
    )


def with_struct_fields(
    rows: DataFrame, struct: Column, fields: Sequence[str]
) -> DataFrame:
    """Add the given ``fields`` of ``struct`` as columns, evaluating the struct only once."""
    temp_col = unique_column_name(rows, "fields")
    columns = {field: F.col(temp_col)[field] for field in fields}
    return rows.withColumn(temp_col, struct).withColumns(columns).drop(temp_col)


def stored(rows: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Materialise ``rows`` to shared storage and let Spark clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, label, compression)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents by id hash, with their ``text`` and ``label``.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); rows with a null in either are ignored.
    Duplicate ids resolve to the majority label (1 on a tie) and the lexicographically smallest text.
    """
    sampled_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg((F.avg("label") >= 0.5).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", text_bytes().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
