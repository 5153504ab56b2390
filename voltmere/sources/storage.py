"""Path utilities for any Hadoop-compatible file system available to the Spark session."""

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob. Intended for marker files, not data files."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly in ``folder``. Intended for partitions, not data files."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it doesn't already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new small file. Raises if the file already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename ``path`` to ``new_path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


class ScratchFolder:
    """A randomly named temporary folder that this object owns and can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._file_system.deleteOnExit(self._location)
