"""Crash-safe, in-place rewrites of a Parquet table.

An overwrite deletes the old files before all the new ones are in place. To avoid data loss, the new
rows are first staged in a write-ahead journal next to the table and marked pending; only then is
the table overwritten. The next reader replays any pending entry, which is idempotent.
A table supports only one writer at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltmere.sources import parquet, storage
from voltmere.sources.files import require_not_source_folder
from voltmere.sources.tables import (
    PENDING_MARKER,
    journal_folder,
    list_pending_rewrites,
)

_APPLIED = "_APPLIED"
_ABANDONED = "_ABANDONED"
_EMPTY_PARTITION_MARKER = "_EMPTIED_"


def collect_distinct_dates(rows: DataFrame) -> list[date]:
    """Return the sorted distinct ``date`` values. Their low cardinality makes collecting safe."""
    return sorted(row.date for row in rows.select("date").distinct().collect())


def is_in_dates(days: Sequence[date]) -> Column:
    """Build a predicate for ``date`` in ``days``. Uses SQL literals to support very early years."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return F.expr(f"date IN ({date_literals})" if days else "false")


def filter_by_dates(rows: DataFrame, days: Sequence[date]) -> DataFrame:
    """Filter to the given days, with partition pruning if the table is partitioned by date."""
    return rows.filter(is_in_dates(days))


def overwrite_days(arranged: DataFrame, folder: str) -> None:
    """Overwrite only the date partitions present in ``arranged``."""
    writer = arranged.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("date").parquet(folder)


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table sorted by ``cluster_keys`` and, if ``by_day``, partitioned by ``date``."""

    spark: SparkSession
    folder: str
    cluster_keys: Sequence[str]
    by_day: bool = True

    def create(self, rows: DataFrame) -> None:
        """Create or replace the table from another source, which needs no journal entry.

        Pending rewrites of the old table are abandoned, as replaying them would corrupt the new one.
        """
        require_not_source_folder(rows, self.folder)
        for entry_path in list_pending_rewrites(self.spark, self.folder):
            storage.rename(
                self.spark,
                f"{entry_path}/{PENDING_MARKER}",
                f"{entry_path}/{_ABANDONED}",
            )
        self._replace_all(rows)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Recover any interrupted rewrite and read the table. Only an empty table needs ``schema``."""
        self.recover()
        if schema is None:
            return self.spark.read.parquet(self.folder)
        return parquet.read_with_schema(self.spark, self.folder, schema)

    def recover(self) -> None:
        """Replay pending rewrites. Their journal entries are marked applied but not deleted."""
        for entry_path in list_pending_rewrites(self.spark, self.folder):
            self._apply(entry_path, self.spark.read.parquet(entry_path))

    def rewrite(
        self, rows: DataFrame, days: Sequence[date] = (), file_count: int = 0
    ) -> None:
        """Overwrite the table with ``rows``, or only the ``days`` partitions if it is partitioned.

        Spark sizes the output files by default. If ``file_count`` is set, the ``_file`` column
        assigns each row to one of that many files.
        """
        entry = storage.ScratchFolder(
            self.spark, journal_folder(self.folder), "rewrite"
        )
        observation = Observation()
        if days:
            written_dates = F.array_join(
                F.collect_set(F.col("date").cast("string")), " "
            )
            rows = rows.observe(observation, written_dates.alias("days"))
        staged_df = parquet.materialize(rows, entry.path)
        for day in (
            set(map(str, days)).difference(observation.get["days"].split())
            if days
            else ()
        ):
            storage.touch(self.spark, f"{entry.path}/{_EMPTY_PARTITION_MARKER}{day}")
        storage.touch(self.spark, f"{entry.path}/{PENDING_MARKER}")
        self._apply(entry.path, staged_df, file_count)
        entry.remove()

    def _replace_all(self, rows: DataFrame) -> None:
        if self.by_day:
            parquet.write_by_day(rows, self.folder, self.cluster_keys)
        else:
            parquet.build_overwrite_writer(
                parquet.cluster_by_keys(rows, self.cluster_keys)
            ).parquet(self.folder)

    def _apply(
        self, entry_path: str, staged_df: DataFrame, file_count: int = 0
    ) -> None:
        rows = staged_df.drop("_file")
        if not self.by_day:
            self._replace_all(rows)
        elif file_count:
            repartitioned_df = staged_df.repartitionById(file_count, "_file").drop(
                "_file"
            )
            overwrite_days(
                repartitioned_df.sortWithinPartitions("date", *self.cluster_keys),
                self.folder,
            )
        else:
            overwrite_days(parquet.by_day(rows, self.cluster_keys), self.folder)
        # Dynamic overwrite skips partitions with no remaining rows, so clear those by path.
        for marker in storage.glob_paths(
            self.spark, f"{entry_path}/{_EMPTY_PARTITION_MARKER}*"
        ):
            partition_path = (
                f"{self.folder}/date={marker.rpartition(_EMPTY_PARTITION_MARKER)[2]}"
            )
            parquet.build_overwrite_writer(rows.limit(0)).partitionBy("date").parquet(
                partition_path
            )
        storage.rename(
            self.spark, f"{entry_path}/{PENDING_MARKER}", f"{entry_path}/{_APPLIED}"
        )
