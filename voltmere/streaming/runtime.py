"""Shared streaming helpers for reading the file source and starting queries.

No stream sets a watermark. Samples can arrive weeks late, and a single far-future timestamp would
advance the watermark past every valid row. State is therefore retained indefinitely, on disk in
RocksDB.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from voltmere.schema import RAW_SAMPLE_SCHEMA
from voltmere.sources import storage
from voltmere.sources.tables import PARQUET_GLOB

FILES_PER_BATCH = 1000

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a mounted disk, the default checkpoint file manager spawns several subprocesses per rename.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def read_sample_stream(
    spark: SparkSession, input_path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream raw samples, reading each existing or new Parquet file in ``input_path`` once."""
    reader = spark.readStream.schema(RAW_SAMPLE_SCHEMA)
    reader = reader.options(
        pathGlobFilter=PARQUET_GLOB, maxFilesPerTrigger=files_per_batch
    )
    return reader.parquet(input_path)


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint under ``folder``.

    ``every`` is the trigger interval, such as ``"1 minute"``. Without it, the query processes all
    available files and stops. Settings already configured on the session take precedence.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    is_mounted = storage.qualify_path(spark, folder).startswith("file:")
    settings = _STATE_STORE_SETTINGS | (_MOUNTED_DISK_SETTINGS if is_mounted else {})
    session_conf = spark.conf.getAll
    defaults = {
        name: value for name, value in settings.items() if name not in session_conf
    }
    for name, value in defaults.items():
        spark.conf.set(name, value)
    try:
        return writer.trigger(**trigger).start(checkpointLocation=f"{folder}/progress")
    finally:
        for name in defaults:
            spark.conf.unset(name)


def table_folder(folder: str) -> str:
    """Return the output table path under a stream's base ``folder``."""
    return f"{folder}/table"
