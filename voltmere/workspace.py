"""Working folders on storage shared by all executors."""

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from voltmere.session import is_local_mode
from voltmere.sources import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_shipped_to = weakref.WeakSet()
_ship_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder, which may be left unset only in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _local_folder()


@cache
def _local_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="voltmere-")).as_uri()


def create_work_folder(spark: SparkSession, label: str) -> str:
    """Create an empty working folder that is deleted when the application exits."""
    folder = storage.ScratchFolder(spark, shared_folder(spark), label)
    folder.remove_at_exit()
    return folder.path


def create_local_work_folder(spark: SparkSession, label: str) -> str:
    """Create a working folder on the local filesystem and return its path without a URI scheme.

    Its parent is the shared folder if that is on a mounted disk, or a temporary folder otherwise.
    """
    parent = storage.qualify_path(spark, shared_folder(spark))
    if not parent.startswith("file:"):
        parent = storage.qualify_path(spark, _local_folder())
    folder = storage.ScratchFolder(spark, parent, label)
    folder.remove_at_exit()
    return folder.path.removeprefix("file:")


def create_work_database(spark: SparkSession, label: str) -> str:
    """Create a catalog database located in a new working folder and return its name."""
    name = f"{label}_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {{folder}}",
        folder=create_work_folder(spark, label),
    )
    return name


def materialize(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to a working folder as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so a later join broadcasts the result only if it really is small.
    """
    spark = rows.sparkSession
    folder = create_work_folder(spark, label)
    rows.write.mode("append").parquet(folder, compression=compression)
    return spark.read.schema(rows.schema).parquet(folder)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package as a zip file so executors can import it without installing it."""
    package = Path(__file__).parent
    with _ship_lock:
        # A package loaded from an archive was already distributed with the application.
        if spark.sparkContext in _shipped_to or not package.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package.rglob("*.py"):
                archive.write(module, module.relative_to(package.parent))
        path = f"{create_work_folder(spark, 'library')}/{package.name}.zip"
        storage.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(storage.qualify_path(spark, path))
        _shipped_to.add(spark.sparkContext)
