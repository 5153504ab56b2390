"""Downsample each device's history so that samples are a minimum gap apart.

Whether a sample is retained depends on the last retained sample, so the problem is inherently
sequential. The only state is the *next eligible time* (``free_at``): the earliest time at which
another sample may be retained. A history that fits in one slice is scanned directly. For a longer
one, each slice is first reduced to a *transition table* (``_Crossing``), which maps the next
eligible time before the slice (its entry time) to the one after it (its exit time). Chaining the
transitions yields every slice's actual entry time, so all slices can then be scanned in parallel.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmere.functions.clock import MICROS_PER_SECOND, epoch_micros
from voltmere.operators.history import SLICE_COLUMN, Histories
from voltmere.workspace import materialize, ship_library

MIN_GAP_SECONDS = 900
# Maximum number of transition rows to chain in a single task.
MAX_CHAINED_ROWS = 5_000_000

_MIN_TIME_SENTINEL = -(2**62)
_TRANSITION_SCHEMA = "block bigint, entered_by bigint, free_after bigint"


def thin(
    samples: DataFrame,
    min_gap_seconds: int = MIN_GAP_SECONDS,
    chained_rows: int = MAX_CHAINED_ROWS,
) -> DataFrame:
    """Keep each device's first sample, then each at least the minimum gap after the last one kept.

    ``represents`` counts a retained sample and the distinct samples dropped after it.
    """
    if min_gap_seconds <= 0:
        raise ValueError("min_gap_seconds must be positive")
    ship_library(samples.sparkSession)
    gap_micros = min_gap_seconds * MICROS_PER_SECOND
    sample_columns = ["id", "timestamp", "battery_level"]
    histories = Histories.of(
        samples.select(
            "device_id", *sample_columns, epoch_micros(F.col("timestamp")).alias("time")
        )
    )
    sorted_df = (
        _with_entry_times(
            histories, gap_micros, fan_in=max(2, chained_rows // histories.slice_rows)
        )
        .select("device_id", SLICE_COLUMN, "time", "free_at", *sample_columns)
        .repartition("device_id", SLICE_COLUMN)
        .sortWithinPartitions("device_id", SLICE_COLUMN, "time", "id")
    )
    scanned_df = sorted_df.mapInArrow(
        lambda batches: _scan_slices(batches, gap_micros), sorted_df.schema
    )
    is_retained = F.col("time") + gap_micros == F.col("free_at")
    retained_id = F.when(is_retained, F.col("id"))
    return (
        scanned_df.groupBy("device_id", "free_at")
        .agg(
            *(F.min_by(name, retained_id).alias(name) for name in sample_columns),
            F.count("*").alias("represents"),
        )
        .select("id", "device_id", "timestamp", "battery_level", "represents")
    )


def _with_entry_times(histories: Histories, gap_micros: int, fan_in: int) -> DataFrame:
    """Add a ``free_at`` column containing the entry time of each row's slice."""
    if histories.slice_count == 1:
        return histories.sliced.withColumn("free_at", F.lit(_MIN_TIME_SENTINEL))
    slices_df = histories.cut_rows.selectExpr(
        "device_id", f"bigint({SLICE_COLUMN}) AS block", "time"
    )
    sorted_df = slices_df.repartition("device_id", "block").sortWithinPartitions(
        *slices_df.columns
    )
    transitions_df = sorted_df.mapInArrow(
        lambda batches: _compute_slice_transitions(batches, gap_micros),
        _schema_with_device_id(slices_df, _TRANSITION_SCHEMA),
    )
    entry_times_df = _compute_entry_times(
        transitions_df, histories.slice_count, fan_in, gap_micros
    )
    return histories.sliced.join(
        entry_times_df.withColumnRenamed("block", SLICE_COLUMN),
        ["device_id", SLICE_COLUMN],
        "left",
    ).withColumn("free_at", F.coalesce("free_at", F.lit(_MIN_TIME_SENTINEL)))


def _compute_entry_times(
    crossings: DataFrame, block_count: int, fan_in: int, gap_micros: int
) -> DataFrame:
    """Compute each block's entry time as ``free_at``, materialized so Spark knows its small size.

    No task receives more than ``fan_in`` transition tables. If there are more, adjacent tables are
    composed into those of parent blocks, whose entry times are computed recursively first.
    """
    children_df = crossings.withColumn("parent", F.floor(F.col("block") / fan_in))
    if block_count <= fan_in:
        children_df = children_df.withColumn("free_at", F.lit(_MIN_TIME_SENTINEL))
    else:
        children_df = materialize(children_df, "crossings")
        parents_df = _apply_per_group(
            children_df,
            "parent",
            lambda pdf: _merge_block_transitions(pdf, gap_micros),
            _TRANSITION_SCHEMA,
        )
        parent_entry_times_df = _compute_entry_times(
            parents_df, -(-block_count // fan_in), fan_in, gap_micros
        )
        children_df = children_df.join(
            parent_entry_times_df.withColumnRenamed("block", "parent"),
            ["device_id", "parent"],
        )
    entry_times_df = _apply_per_group(
        children_df, "parent", _propagate_entry_times, "block bigint, free_at bigint"
    )
    return materialize(entry_times_df, "entry-times")


def _schema_with_device_id(df: DataFrame, schema_ddl: str) -> str:
    return f"device_id {df.schema['device_id'].dataType.simpleString()}, {schema_ddl}"


def _apply_per_group(
    df: DataFrame, group_column: str, func, schema_ddl: str
) -> DataFrame:
    """Apply ``func`` per device and group. ``block`` defaults to the value of ``group_column``."""

    def apply_with_keys(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"device_id": key[0], "block": key[1], **func(pdf)})

    return df.groupBy("device_id", group_column).applyInPandas(
        apply_with_keys, _schema_with_device_id(df, schema_ddl)
    )


class _Crossing(NamedTuple):
    """Transition table mapping a block's entry time to its exit time.

    Entry times in ``(entered_by[i - 1], entered_by[i]]`` map to ``free_after[i]``.
    """

    entered_by: np.ndarray
    free_after: np.ndarray

    def leave(self, entry_times: np.ndarray) -> np.ndarray:
        """Look up exit times. Entry times after the block's last sample pass through unchanged."""
        indices = np.searchsorted(self.entered_by, entry_times)
        is_past_end = indices == len(self.entered_by)
        return np.where(
            is_past_end, entry_times, self.free_after.take(indices, mode="clip")
        )

    def trimmed(self, gap_micros: int) -> "_Crossing":
        """Drop rows that are unreachable or have the same exit time as the next row."""
        reachable_count = (
            np.searchsorted(self.entered_by, self.entered_by[0] + gap_micros) + 1
        )
        entered_by = self.entered_by[:reachable_count]
        free_after = self.free_after[:reachable_count]
        keep_mask = np.append(free_after[:-1] != free_after[1:], True)
        return _Crossing(entered_by[keep_mask], free_after[keep_mask])

    def then(self, next_transition: "_Crossing") -> "_Crossing":
        """Compose this block's transition table with that of the next block."""
        is_past_end = next_transition.entered_by > self.entered_by[-1]
        return _Crossing(
            np.append(self.entered_by, next_transition.entered_by[is_past_end]),
            np.append(
                next_transition.leave(self.free_after),
                next_transition.free_after[is_past_end],
            ),
        )


def _compute_slice_transitions(
    batches: Iterator[pa.RecordBatch], gap_micros: int
) -> Iterator[pa.RecordBatch]:
    """Yield each sorted slice's transition table, composed from per-batch partial tables."""

    def iter_partial_transitions() -> Iterator[tuple[tuple, _Crossing]]:
        for batch in filter(len, batches):
            device_ids, block_ids, times = (
                c.to_numpy(zero_copy_only=False) for c in batch.columns
            )
            slice_starts = np.flatnonzero(
                _change_mask(device_ids) | _change_mask(block_ids)
            )
            for start, slice_times in zip(
                slice_starts, np.split(times, slice_starts[1:])
            ):
                yield (batch["device_id"][start], batch["block"][start]), _crossing(
                    slice_times, gap_micros
                )

    for key, partials in groupby(iter_partial_transitions(), itemgetter(0)):
        transition = _compose_transitions(map(itemgetter(1), partials), gap_micros)
        key_arrays = (pa.repeat(value, len(transition.entered_by)) for value in key)
        yield pa.record_batch(
            [*key_arrays, *transition], ["device_id", "block", *transition._fields]
        )


def _compose_transitions(crossings: Iterable[_Crossing], gap_micros: int) -> _Crossing:
    return reduce(
        lambda acc, transition: acc.then(transition).trimmed(gap_micros), crossings
    )


def _crossing(times: np.ndarray, gap_micros: int) -> _Crossing:
    """Build a transition table by pointer jumping from each possible first retained sample."""
    times = np.unique(times)
    next_indices = np.searchsorted(times, times + gap_micros)
    last_retained = np.where(
        next_indices < len(times), next_indices, np.arange(len(times))
    )
    while not np.array_equal(
        jump_targets := last_retained[last_retained], last_retained
    ):
        last_retained = jump_targets
    return _Crossing(times, times[last_retained] + gap_micros).trimmed(gap_micros)


def _group_transitions_by_block(crossings: pd.DataFrame) -> dict[int, _Crossing]:
    block_groups = crossings.sort_values("entered_by").groupby("block", sort=True)
    return {
        block_id: _Crossing(pdf["entered_by"].to_numpy(), pdf["free_after"].to_numpy())
        for block_id, pdf in block_groups
    }


def _merge_block_transitions(
    crossings: pd.DataFrame, gap_micros: int
) -> dict[str, np.ndarray]:
    """Compose the transition tables of consecutive blocks into a single table."""
    return _compose_transitions(
        _group_transitions_by_block(crossings).values(), gap_micros
    )._asdict()


def _propagate_entry_times(crossings: pd.DataFrame) -> dict[str, list[int]]:
    """Compute the entry times of consecutive blocks from the entry time of the first."""
    transitions_by_block = _group_transitions_by_block(crossings)
    entry_times = [int(crossings["free_at"].iloc[0])]
    for transition in transitions_by_block.values():
        entry_times.append(int(transition.leave(entry_times[-1])))
    return {"block": list(transitions_by_block), "free_at": entry_times[:-1]}


def _scan_slices(
    batches: Iterator[pa.RecordBatch], gap_micros: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate sorted rows and set ``free_at`` to the next eligible time after each row."""
    last_row = None
    for batch in filter(len, batches):
        device_ids, slice_ids, sample_ids, times, entry_times = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("device_id", SLICE_COLUMN, "id", "time", "free_at")
        )
        # Assign a run ID to each slice in this batch. The first may continue from the previous batch.
        run_ids = np.cumsum(_change_mask(device_ids) | _change_mask(slice_ids))
        is_distinct = _change_mask(sample_ids)
        if last_row and (last_row["device_id"], last_row[SLICE_COLUMN]) == (
            device_ids[0],
            slice_ids[0],
        ):
            entry_times = np.where(run_ids == 1, last_row["free_at"], entry_times)
            is_distinct[0] = sample_ids[0] != last_row["id"]
        next_eligible_times = pa.array(
            _compute_next_eligible_times(times, entry_times, run_ids, gap_micros)
        )
        scanned_batch = batch.set_column(
            batch.schema.get_field_index("free_at"), "free_at", next_eligible_times
        )
        (last_row,) = scanned_batch.select(
            ["device_id", SLICE_COLUMN, "id", "free_at"]
        )[-1:].to_pylist()
        yield scanned_batch.filter(pa.array(is_distinct))


def _change_mask(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])


def _compute_next_eligible_times(
    times: np.ndarray, entry_times: np.ndarray, run_ids: np.ndarray, gap_micros: int
) -> np.ndarray:
    """Return the next eligible time after each row of several sorted runs, given their entry times.

    Rows at or after their entry time are mapped onto one time axis, with runs ``gap_micros`` apart,
    so that a single successor chain covers all retained rows. Pointer jumping then finds them in a
    logarithmic number of array operations.
    """
    candidate_indices = np.flatnonzero(times >= entry_times)
    if not candidate_indices.size:
        return entry_times
    capped_deltas = np.minimum(
        np.diff(times[candidate_indices], prepend=times[candidate_indices[0]]),
        gap_micros,
    )
    offsets = np.cumsum(
        np.where(_change_mask(run_ids[candidate_indices]), gap_micros, capped_deltas)
    )
    jump_targets = np.append(
        np.searchsorted(offsets, offsets + gap_micros), candidate_indices.size
    )
    retained_indices = np.zeros(1, dtype=np.int64)
    while retained_indices[-1] < candidate_indices.size:
        retained_indices = np.append(retained_indices, jump_targets[retained_indices])
        jump_targets = jump_targets[jump_targets]
    last_retained = retained_indices[
        np.searchsorted(
            retained_indices, np.arange(candidate_indices.size), side="right"
        )
        - 1
    ]
    next_eligible_times = entry_times.copy()
    next_eligible_times[candidate_indices] = (
        times[candidate_indices[last_retained]] + gap_micros
    )
    return next_eligible_times
