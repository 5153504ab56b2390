"""Idempotent publishing of processed files to the lake, keyed by file name."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import suppress
from urllib.parse import unquote

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmere.sources import storage
from voltmere.sources.files import (
    list_file_names,
    read_parquet_footers,
    require_not_source_folder,
    repartition_file_listing,
    get_task_file_system,
    is_task_file_system_supported,
)
from voltmere.sources.parquet import (
    require_parquet_files,
    scan_parquet_dir,
    materialize,
    write_parquet,
)
from voltmere.sources.tables import PARQUET_GLOB, create_metadata_df

log = logging.getLogger(__name__)

LAKE_TABLES = ("devices", "samples")
RECEIPTS_FOLDER = "_uploads"


def publish(
    spark: SparkSession,
    processed_dir: str,
    lake_dir: str,
    inventory: DataFrame | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Copy unpublished processed files to the lake and return a receipt for each file checked.

    A file is skipped if its name exists in the lake or as an ``object_name`` in ``inventory``.
    ``max_files`` limits the files considered per table, in name order. Receipts record whether a
    file was ``uploaded`` or ``skipped`` and when it was stored; they are written to the lake's
    ``_uploads`` directory.

    Files are matched by name only. For samples that may be redelivered under another file name, use
    :func:`voltmere.lake.deliveries.append_new_samples`.
    """
    source_names, lake_names = [], []
    for table in LAKE_TABLES:
        names = require_parquet_files(spark, f"{processed_dir}/{table}")[:max_files]
        source_names += [f"{table}/{name}" for name in names]
        lake_names += [
            f"{table}/{name}" for name in list_file_names(spark, f"{lake_dir}/{table}")
        ]
    candidates = create_metadata_df(spark, zip(source_names), "object_name string")
    existing = create_metadata_df(spark, zip(lake_names), "object_name string")
    if inventory is not None:
        existing = existing.union(inventory.select("object_name"))

    copied = _copy_files(
        candidates.join(existing, "object_name", "left_anti"), processed_dir, lake_dir
    )
    action = F.when(F.col("stored_at").isNull(), "skipped").otherwise("uploaded")
    receipts = materialize(
        candidates.join(copied, "object_name", "left").withColumn("action", action),
        f"{lake_dir}/{RECEIPTS_FOLDER}/run-{uuid.uuid4().hex}",
    )
    log.info("Checked %d files against %s", len(source_names), lake_dir)
    return receipts


def publish_and_verify(
    spark: SparkSession,
    processed_dir: str,
    lake_dir: str,
    inventory: DataFrame | None = None,
) -> DataFrame:
    """Publish twice to check idempotency, and report row counts for each file.

    ``row_count`` is read from the processed file. ``rows_added`` is read from the lake copy if
    either run uploaded it, and is 0 otherwise.
    """
    first_run = publish(spark, processed_dir, lake_dir, inventory)
    second_run = publish(spark, processed_dir, lake_dir, inventory)
    source_counts = read_parquet_footers(spark, processed_dir).selectExpr(
        "path AS object_name", "row_count"
    )
    lake_counts = read_parquet_footers(spark, lake_dir).selectExpr(
        "path AS object_name", "row_count AS held"
    )
    was_uploaded = F.lit("uploaded").isin(F.col("action"), F.col("rerun_action"))
    return (
        source_counts.join(first_run.select("object_name", "action"), "object_name")
        .join(
            second_run.selectExpr("object_name", "action AS rerun_action"),
            "object_name",
        )
        .join(lake_counts, "object_name", "left")
        .withColumn("rows_added", F.when(was_uploaded, F.col("held")).otherwise(0))
        .drop("held")
    )


def supersede(spark: SparkSession, processed_dir: str, lake_dir: str) -> None:
    """Overwrite the lake tables with those of the processed zone, regardless of file names."""
    tables = {
        table: scan_parquet_dir(spark, f"{processed_dir}/{table}")
        for table in LAKE_TABLES
    }
    for table, df in tables.items():
        replace_with_copy(df, f"{lake_dir}/{table}")
        log.info("Published %d files of %s", len(df.inputFiles()), table)


def replace_with_copy(df: DataFrame, target_dir: str) -> None:
    """Overwrite ``target_dir`` with a Parquet table. ``df`` must be a plain scan of whole files.

    Writes an empty table with the same schema, then copies the files on executors without decoding
    them. Partitioned tables, and paths that only Spark can open, fall back to a regular write.
    """
    spark = df.sparkSession
    require_not_source_folder(df, target_dir)
    path_parts = [unquote(uri).rpartition("/") for uri in df.inputFiles()]
    source_dirs = {source_dir for source_dir, _, _ in path_parts}
    if len(source_dirs) != 1 or not all(
        is_task_file_system_supported(spark, path)
        for path in (*source_dirs, target_dir)
    ):
        write_parquet(df, target_dir)
        return
    write_parquet(df.limit(0), target_dir)
    names = create_metadata_df(
        spark, ([name] for _, _, name in path_parts), "object_name string"
    )
    _copy_files(names, source_dirs.pop(), target_dir).write.format("noop").mode(
        "append"
    ).save()


def require_unpublished(spark: SparkSession, processed_dir: str, lake_dir: str) -> None:
    """Raise if :func:`publish` would add samples that exist in the lake under other file names.

    Each transform run generates new file names, so publishing a rerun would duplicate its rows.
    """
    table_paths = f"{processed_dir}/samples", f"{lake_dir}/samples"
    source_names, lake_names = (
        set(list_file_names(spark, path, PARQUET_GLOB)) for path in table_paths
    )
    if source_names <= lake_names or lake_names <= source_names:
        return
    incoming_ids, existing_ids = (
        spark.read.parquet(*(f"{path}/{name}" for name in names))
        .select("id")
        .distinct()
        for path, names in zip(
            table_paths, (source_names - lake_names, lake_names - source_names)
        )
    )
    if not incoming_ids.join(existing_ids, "id").isEmpty():
        raise ValueError(
            f"{lake_dir} holds another transform of these samples; supersede it"
        )


def copy_atomically(
    source_fs: pyarrow.fs.FileSystem,
    source_path: str,
    target_fs: pyarrow.fs.FileSystem,
    target_path: str,
) -> None:
    """Copy to a hidden temporary file and rename it, so that a failure leaves no partial file."""
    target_dir = target_path.rpartition("/")[0]
    temp_path = f"{target_dir}/.copy-{uuid.uuid4().hex}"
    target_fs.create_dir(target_dir)
    try:
        pyarrow.fs.copy_files(source_path, temp_path, source_fs, target_fs)
        target_fs.move(temp_path, target_path)
    except BaseException:
        with suppress(OSError):
            target_fs.delete_file(temp_path)
        raise


def _copy_files(objects: DataFrame, source_dir: str, target_dir: str) -> DataFrame:
    """Copy files byte for byte on executors, adding each copy's modification time as ``stored_at``.

    Existing target files are skipped, so task retries are idempotent.
    """
    source_uri = storage.qualify_path(objects.sparkSession, source_dir)
    target_uri = storage.qualify_path(objects.sparkSession, target_dir)

    def copy_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        source_fs, source_root = get_task_file_system(source_uri)
        target_fs, target_root = get_task_file_system(target_uri)

        def copy_file(name: str) -> int:
            target_path = f"{target_root}/{name}"
            if (
                target_fs.get_file_info(target_path).type
                == pyarrow.fs.FileType.NotFound
            ):
                copy_atomically(
                    source_fs, f"{source_root}/{name}", target_fs, target_path
                )
            return target_fs.get_file_info(target_path).mtime_ns // 1000

        for batch in batches:
            mtime_micros = batch["object_name"].map(copy_file)
            yield batch.assign(stored_at=pd.to_datetime(mtime_micros, unit="us"))

    schema = "object_name string, stored_at timestamp_ntz"
    return repartition_file_listing(objects, "object_name").mapInPandas(
        copy_files, schema
    )
