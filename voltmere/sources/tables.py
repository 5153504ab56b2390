"""Readers for the named input tables in a data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voltmere.functions.clock import timestamp_ntz_sql
from voltmere.functions.text import quote_identifier
from voltmere.operators.cleaning import clean_samples
from voltmere.schema import PROCESSED_COLUMN_RENAMES, RAW_SAMPLE_SCHEMA
from voltmere.sources import storage

PARQUET_GLOB = "*.parquet"
# Marks a journal entry whose rewrite has started but not finished (see ``voltmere.lake.rewrite``).
PENDING_MARKER = "_PENDING"

# A zone may store its raw or processed samples under the alias ``samples``.
_TABLE_ALIASES = {"samples_raw": ("samples",)}


def resolve_table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return a table's path, trying ``<table_name>.parquet``, ``<table_name>``, then aliases."""
    for candidate in (
        f"{table_name}.parquet",
        table_name,
        *_TABLE_ALIASES.get(table_name, ()),
    ):
        if storage.exists(spark, f"{data_dir}/{candidate}"):
            return f"{data_dir}/{candidate}"
    raise FileNotFoundError(f"No table {table_name} in {data_dir}")


def journal_folder(table_path: str) -> str:
    """Return the journal folder where a table's rewrites are staged before being applied."""
    return f"{table_path.rstrip('/')}.journal"


def list_pending_rewrites(spark: SparkSession, table_path: str) -> list[str]:
    """Return the journal entries of pending rewrites, which may have left the table incomplete."""
    markers = storage.glob_paths(
        spark, f"{journal_folder(table_path)}/*/{PENDING_MARKER}"
    )
    return [marker.rpartition("/")[0] for marker in markers]


def require_no_pending_rewrites(spark: SparkSession, table_path: str) -> None:
    """Raise if the table at ``table_path`` has a pending rewrite."""
    if list_pending_rewrites(spark, table_path):
        raise RuntimeError(
            f"A rewrite of {table_path} is unfinished; if its job was stopped, rerun it"
        )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table. Raises if a rewrite is pending, to avoid returning partial data."""
    path = resolve_table_path(spark, data_dir, table_name)
    require_no_pending_rewrites(spark, path)
    return spark.read.parquet(path, pathGlobFilter=PARQUET_GLOB)


def read_raw_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the samples as exported, without cleaning."""
    return read_table(spark, data_dir, "samples_raw")


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the samples fact table, cleaning it on read unless it is already processed."""
    samples = read_raw_samples(spark, data_dir)
    return samples if _is_processed(samples) else clean_samples(samples)


def samples_sql(spark: SparkSession, data_dir: str) -> str:
    """Return FROM-clause SQL for samples with non-null required keys, including their ``date``.

    Spark relists the files each time it resolves this SQL, so a view over it stays up to date.
    """
    samples = read_raw_samples(spark, data_dir)
    path = storage.qualify_path(
        spark, resolve_table_path(spark, data_dir, "samples_raw")
    )
    source_sql = (
        f"parquet.{quote_identifier(path)} WITH (pathGlobFilter '{PARQUET_GLOB}')"
    )
    if _is_processed(samples):
        return source_sql
    timestamp_sql = timestamp_ntz_sql("timestamp", dict(samples.dtypes)["timestamp"])
    keys_not_null = f"{timestamp_sql} IS NOT NULL AND device_id IS NOT NULL"
    return f"(SELECT *, CAST({timestamp_sql} AS DATE) AS date FROM {source_sql} WHERE {keys_not_null})"


def _is_processed(samples: DataFrame) -> bool:
    return {"date", *PROCESSED_COLUMN_RENAMES.values()} <= set(samples.columns)


def create_empty_samples(spark: SparkSession) -> DataFrame:
    """Create an empty fact table, for when there are no files to infer the schema from."""
    return clean_samples(create_metadata_df(spark, [], RAW_SAMPLE_SCHEMA))


def read_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the device dimension table, which may contain duplicate IDs."""
    return read_table(spark, data_dir, "devices")


def create_metadata_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of job metadata, such as column names or row counts.

    It is built with Arrow, so reading it doesn't start a Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
