"""File listings and Parquet footers as DataFrames."""

import re
from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmere.functions.clock import to_utc_ntz
from voltmere.sources import storage
from voltmere.sources.tables import PARQUET_GLOB, create_metadata_df
from voltmere.workspace import ship_library

_SCHEME = "^[^:]*:/*"
_FOOTER_SCHEMA = "column_names array<string>, row_count bigint, error string"
# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def list_file_names(
    spark: SparkSession, root: str, glob: str = "*", recursive: bool = True
) -> list[str]:
    """Return the sorted paths, relative to ``root``, of files whose name matches ``glob``.

    Files and folders whose name starts with ``_`` or ``.`` are skipped. Returns an empty list if
    ``root`` doesn't exist.
    """
    if not storage.exists(spark, root):
        return []
    return _relative_names(_file_source(spark, root, glob, recursive), root)


def read_file_metadata(
    spark: SparkSession, root: str, glob: str = "*", recursive: bool = True
) -> DataFrame:
    """Return ``path``, ``size_bytes`` and ``modified_at`` for each non-empty matching file.

    Files are matched as in :func:`list_file_names`. None is opened, so one task per core is enough
    regardless of file size.
    """
    metadata_df = _file_source(spark, root, glob, recursive).select(
        F.substr(
            F.col("path"), F.lit(len(storage.qualify_path(spark, root)) + 2)
        ).alias("path"),
        F.col("length").alias("size_bytes"),
        to_utc_ntz(F.col("modificationTime")).alias("modified_at"),
    )
    return metadata_df.coalesce(spark.sparkContext.defaultParallelism)


def list_files(
    spark: SparkSession, root: str, glob: str = "*", recursive: bool = True
) -> DataFrame:
    """Like :func:`read_file_metadata`, but include empty files with a null ``modified_at``."""
    paths_df = create_metadata_df(
        spark, zip(list_file_names(spark, root, glob, recursive)), "path string"
    )
    metadata_df = read_file_metadata(spark, root, glob, recursive)
    return paths_df.join(metadata_df, "path", "left").fillna(0, ["size_bytes"])


def read_parquet_footers(
    spark: SparkSession, root: str, recursive: bool = True
) -> DataFrame:
    """Return ``column_names`` and ``row_count``, or ``error``, per Parquet file under ``root``.

    Tasks read only the footers. A corrupt file is reported in its own row without failing the job.
    """
    root_uri = storage.qualify_path(spark, root)

    def read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file_system, folder = get_task_file_system(root_uri)
        for batch in batches:
            footers = [
                _read_footer(file_system, f"{folder}/{path}") for path in batch["path"]
            ]
            columns = ["column_names", "row_count", "error"]
            yield batch.join(pd.DataFrame(footers, batch.index, columns, dtype=object))

    listing_df = list_files(spark, root, PARQUET_GLOB, recursive)
    files_df = repartition_file_listing(listing_df.select("path", "size_bytes"), "path")
    return files_df.mapInPandas(
        read_footers, f"path string, size_bytes bigint, {_FOOTER_SCHEMA}"
    )


def relative_path(spark: SparkSession, file_uri: Column, root: str) -> Column:
    """Convert a ``_metadata.file_path`` URI to a decoded path relative to ``root``."""
    decoded_uri = F.url_decode(F.replace(file_uri, F.lit("+"), F.lit("%2B")))
    prefix_length = len(_without_scheme(storage.qualify_path(spark, root))) + 1
    return F.substr(
        F.regexp_replace(decoded_uri, _SCHEME, ""), F.lit(prefix_length + 1)
    )


def require_not_source_folder(df: DataFrame, folder: str) -> None:
    """Raise if ``df`` reads from ``folder``, since overwriting it would delete the unread input."""
    prefix = _without_scheme(storage.qualify_path(df.sparkSession, folder)) + "/"
    if any(_without_scheme(unquote(uri)).startswith(prefix) for uri in df.inputFiles()):
        raise ValueError(
            f"{folder} holds the input, so it can't be replaced with the output"
        )


def repartition_file_listing(files_df: DataFrame, path_column: str) -> DataFrame:
    """Repartition a file listing across all cores. It is small, but each row is expensive."""
    ship_library(files_df.sparkSession)
    return files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, path_column
    )


def get_task_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified URI to an Arrow file system and path, for use on executors."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    return pyarrow.fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{path}"
    )


def is_task_file_system_supported(spark: SparkSession, path: str) -> bool:
    """Return whether :func:`get_task_file_system` supports the file system of ``path``."""
    try:
        get_task_file_system(storage.qualify_path(spark, path))
    except (OSError, pa.ArrowException):
        return False
    return True


def _file_source(
    spark: SparkSession, root: str, glob: str, recursive: bool
) -> DataFrame:
    reader = spark.read.format("binaryFile")
    return reader.load(root, pathGlobFilter=glob, recursiveFileLookup=recursive)


def _relative_names(source_df: DataFrame, root: str) -> list[str]:
    prefix = _without_scheme(storage.qualify_path(source_df.sparkSession, root)) + "/"
    return sorted(
        _without_scheme(unquote(uri)).removeprefix(prefix)
        for uri in source_df.inputFiles()
    )


def _without_scheme(uri: str) -> str:
    return re.sub(_SCHEME, "", uri)


def _read_footer(file_system: pyarrow.fs.FileSystem, path: str) -> tuple:
    try:
        with file_system.open_input_file(path) as file:
            footer = pq.read_metadata(file)
        return footer.schema.to_arrow_schema().names, footer.num_rows, None
    except (OSError, pa.ArrowException) as error:
        return None, None, f"{type(error).__name__}: {error}"
