"""A table with one current row per key, upserted on every micro-batch."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltmere.operators.ordering import first_per_group
from voltmere.sources import storage
from voltmere.sources.parquet import build_overwrite_writer
from voltmere.streaming import runtime

TOMBSTONE_COLUMN = "_removed"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table that resolves each key to its latest row.

    Each batch writes only its changes to its own folder, which a replay overwrites. With the
    default ``merge_every``, every 8th batch also compacts the last 8 batches, every 64th the last
    64 and so on, which limits write amplification in long-running streams. The batch count
    determines which folders to read; the others can be left to a retention policy.
    """

    folder: str
    keys: Sequence[str]
    merge_every: int = 8

    def follow(self, aggregate: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that keeps the table in sync with a streaming aggregate."""
        writer = aggregate.writeStream.outputMode("update").foreachBatch(self.upsert)
        return runtime.start(aggregate.sparkSession, writer, self.folder, every)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch of changes. A tombstone row (``_removed`` is true) deletes its key."""
        spark = changes.sparkSession
        if TOMBSTONE_COLUMN not in changes.columns:
            changes = changes.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        merge_start = batch_id + 1 - self._span(batch_id + 1)
        if merge_ids := [
            batch for batch in self._live_batches(batch_id) if batch >= merge_start
        ]:
            new_versions = changes.withColumn("_batch", F.lit(batch_id))
            changes = self._latest(
                self._versions(spark, merge_ids).unionByName(new_versions)
            )
        if merge_start == 0:
            changes = changes.filter(~F.col(TOMBSTONE_COLUMN))
        build_overwrite_writer(changes).parquet(self._batch_folder(batch_id))
        marker = f"{self._markers}/{batch_id + 1}"
        batch_count = self._stored_batches(spark)
        if not batch_count:
            storage.touch(spark, marker)
        elif batch_count <= batch_id:
            storage.rename(spark, f"{self._markers}/{batch_count}", marker)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current snapshot, excluding columns that start with ``_``.

        Raises ``FileNotFoundError`` if no batch has been committed yet.
        """
        snapshot = self.read_before(spark, self._stored_batches(spark))
        if snapshot is None:
            raise FileNotFoundError(f"No batch has been stored in {self.folder}")
        return snapshot.select(
            *(name for name in snapshot.columns if not name.startswith("_"))
        )

    def read_before(
        self, spark: SparkSession, batch_id: int, matching: DataFrame | None = None
    ) -> DataFrame | None:
        """Return the snapshot before ``batch_id``, or None for the first batch.

        ``matching`` holds values of some key columns and filters the rows before they are merged.
        """
        if not batch_id:
            return None
        versions = self._versions(spark, self._live_batches(batch_id))
        if matching is not None:
            versions = versions.join(matching, matching.columns, "left_semi")
        return (
            self._latest(versions)
            .filter(~F.col(TOMBSTONE_COLUMN))
            .drop(TOMBSTONE_COLUMN)
        )

    @property
    def _markers(self) -> str:
        """The folder holding the commit marker, an empty file named after the batch count."""
        return f"{runtime.table_folder(self.folder)}/_batches"

    def _stored_batches(self, spark: SparkSession) -> int:
        markers = storage.glob_paths(spark, f"{self._markers}/[0-9]*")
        return max((int(marker.rpartition("/")[2]) for marker in markers), default=0)

    def _batch_folder(self, batch_id: int) -> str:
        return f"{runtime.table_folder(self.folder)}/{batch_id:012d}"

    def _span(self, batch_number: int) -> int:
        """Return how many batches are compacted into the folder of ``batch_number`` (1-based)."""
        span = 1
        while batch_number % (span * self.merge_every) == 0:
            span *= self.merge_every
        return span

    def _live_batches(self, batch_count: int) -> Iterator[int]:
        """Yield the batch ids whose folders together cover the first ``batch_count`` batches."""
        while batch_count:
            yield batch_count - 1
            batch_count -= self._span(batch_count)

    def _versions(self, spark: SparkSession, batch_ids: Iterable[int]) -> DataFrame:
        batch = F.regexp_extract("_metadata.file_path", r"/(\d+)/[^/]+$", 1).cast(
            "long"
        )
        return spark.read.parquet(*map(self._batch_folder, batch_ids)).withColumn(
            "_batch", batch
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        return first_per_group(versions, self.keys, [F.desc("_batch")]).drop("_batch")
