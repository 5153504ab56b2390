"""Skew-resistant window operations over each device's ordered history.

A window partitioned by device sends all of a device's rows to one task, and one device can hold a
third of the table. This module samples boundaries that split long histories into slices of similar
size, regardless of timestamp distribution; short histories are not split. Windows are partitioned
by device and slice, and two techniques keep results exact across slices:

* Each boundary is an actual row, so it can be replicated to the end of the previous slice. This is
  enough for ``lead`` to find every row's successor.
* Values that span more rows are aggregated per slice and propagated across those aggregates.

Boundaries are stored in a separate table, so slice size is independent of input size.
Sampling only affects load balancing, never the results.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from voltmere.operators.aggregates import count_by
from voltmere.operators.skew import get_hot_key_threshold
from voltmere.workspace import materialize

SLICE_COLUMN = "_slice"

_SAMPLED_PER_SLICE = 16
_SAMPLED_PER_TASK = 1_000_000
# Slices are assigned by a hierarchical lookup. Each level chooses among this many slice ranges.
_FAN_OUT = 32
_IS_BOUNDARY_COLUMN = "_is_cut"
_IS_SPLIT_COLUMN = "_is_divided"


@dataclass(frozen=True)
class Histories:
    """Device histories split into slices. ``with_*`` methods return a copy with added columns.

    ``order`` lists non-null sort columns that, together with ``device_id``, identify a row: rows
    that match on all of them are duplicates. ``slice_count`` is an exclusive upper bound on slice
    numbers, and ``slice_rows`` is the target number of rows per slice.
    """

    sliced: DataFrame
    order: tuple[str, ...]
    slice_count: int
    slice_rows: int

    @classmethod
    def of(
        cls, df: DataFrame, order: Sequence[str] = ("timestamp", "id")
    ) -> "Histories":
        """Split ``df`` into slices. Scans the key columns once to sample the boundaries."""
        slice_rows = get_hot_key_threshold(df)
        boundaries_df = _sample_slice_boundaries(
            df.select("device_id", F.struct(*order).alias("cut")), slice_rows
        )
        if boundaries_df is None:
            single_slice_columns = {
                SLICE_COLUMN: F.lit(0),
                _IS_BOUNDARY_COLUMN: F.lit(False),
                _IS_SPLIT_COLUMN: F.lit(False),
            }
            return cls(
                df.withColumns(single_slice_columns), tuple(order), 1, slice_rows
            )
        last_slice, max_boundary_occurrences = boundaries_df.agg(
            F.max(SLICE_COLUMN), F.max("records")
        ).first()
        if max_boundary_occurrences > 1:
            # One row's duplicates exceed a slice. No boundary can separate them, so deduplicate.
            df = df.distinct()
        sliced_df = _with_slices(df, F.struct(*order), boundaries_df, last_slice)
        return cls(sliced_df, tuple(order), last_slice + 1, slice_rows)

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far, excluding the internal slice columns."""
        return self.sliced.drop(SLICE_COLUMN, _IS_BOUNDARY_COLUMN, _IS_SPLIT_COLUMN)

    @property
    def cut_rows(self) -> DataFrame:
        """The rows of devices that span multiple slices, including the slice columns."""
        return self.sliced.filter(_IS_SPLIT_COLUMN)

    def with_next(self, *columns: str) -> "Histories":
        """Deduplicate rows and add ``next_<column>`` from the device's next row, if any."""
        slice_id = F.col(SLICE_COLUMN)
        df = self.sliced.withColumn("_own_slice", slice_id)
        if self.slice_count > 1:
            target_slices = F.when(
                F.col(_IS_BOUNDARY_COLUMN), F.array(slice_id - 1, slice_id)
            ).otherwise(F.array(slice_id))
            df = df.withColumn(SLICE_COLUMN, F.explode(target_slices))
        window = self._window()
        differs_from_next = F.lit(False)
        for name in self.order:
            differs_from_next |= ~F.lead(name).over(window).eqNullSafe(F.col(name))
        lead_columns = {f"next_{name}": F.lead(name).over(window) for name in columns}
        paired_df = (
            df.withColumns({**lead_columns, "_last_copy": differs_from_next})
            .filter(F.col("_last_copy") & (slice_id == F.col("_own_slice")))
            .drop("_last_copy", "_own_slice")
        )
        return replace(self, sliced=paired_df)

    def with_last_before(self, **values: Column) -> "Histories":
        """Add the last non-null value of each expression over the device's preceding rows."""
        return self._with_nearest(values, backward=False)

    def with_first_after(self, **values: Column) -> "Histories":
        """Add the first non-null value of each expression over the device's following rows."""
        return self._with_nearest(values, backward=True)

    def with_count_before(self, name: str, condition: Column) -> "Histories":
        """Add a running count of the device's preceding rows that satisfy ``condition``."""
        counted_df = self.sliced.withColumn(
            name, F.count_if(condition).over(_preceding_rows_window(self._window()))
        )
        if self.slice_count == 1:
            return replace(self, sliced=counted_df)
        offsets_df = (
            self.cut_rows.groupBy("device_id", SLICE_COLUMN)
            .agg(F.count_if(condition).alias("_carried"))
            .withColumn(
                "_carried",
                F.sum("_carried").over(_preceding_slices_window(backward=False)),
            )
        )
        joined_df = counted_df.join(offsets_df, ["device_id", SLICE_COLUMN], "left")
        total = F.col(name) + F.coalesce("_carried", F.lit(0))
        return replace(self, sliced=joined_df.withColumn(name, total).drop("_carried"))

    def _with_nearest(
        self, values: Mapping[str, Column], backward: bool
    ) -> "Histories":
        # Reverse the sort order to look ahead: an unbounded following frame takes quadratic time.
        preceding_window = _preceding_rows_window(self._window(backward))
        filled_df = self.sliced.withColumns(
            {
                name: F.last(value, ignorenulls=True).over(preceding_window)
                for name, value in values.items()
            }
        )
        if self.slice_count == 1:
            return replace(self, sliced=filled_df)
        agg_func = F.min_by if backward else F.max_by
        sort_key = F.struct(*self.order)
        carryover_df = self.cut_rows.groupBy("device_id", SLICE_COLUMN).agg(
            *(
                F.last(
                    agg_func(value, F.when(value.isNotNull(), sort_key)),
                    ignorenulls=True,
                )
                .over(_preceding_slices_window(backward))
                .alias(f"_carried_{name}")
                for name, value in values.items()
            )
        )
        joined_df = (
            filled_df.join(carryover_df, ["device_id", SLICE_COLUMN], "left")
            .withColumns(
                {name: F.coalesce(name, f"_carried_{name}") for name in values}
            )
            .drop(*(f"_carried_{name}" for name in values))
        )
        return replace(self, sliced=joined_df)

    def _window(self, backward: bool = False) -> WindowSpec:
        order = map(F.desc if backward else F.asc, self.order)
        return Window.partitionBy("device_id", SLICE_COLUMN).orderBy(*order)


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _preceding_slices_window(backward: bool) -> WindowSpec:
    return _preceding_rows_window(
        Window.partitionBy("device_id").orderBy(
            F.desc(SLICE_COLUMN) if backward else SLICE_COLUMN
        )
    )


def _sample_slice_boundaries(keys_df: DataFrame, slice_rows: int) -> DataFrame | None:
    """Sample per-device slice boundaries, or return None if no history needs splitting.

    Boundaries are roughly ``slice_rows`` apart. Each row holds the boundary's sort key (``cut``),
    the slice it starts and the number of times it was selected (``records``).
    """
    samples_per_slice = min(_SAMPLED_PER_SLICE, slice_rows)
    sampled_df = keys_df.sample(
        fraction=samples_per_slice / slice_rows, seed=0
    ).persist()
    try:
        device_counts_df = count_by(sampled_df, ["device_id"])
        sample_size, max_per_device = device_counts_df.agg(
            F.sum("records"), F.max("records")
        ).first()
        if not sample_size or max_per_device < 2 * samples_per_slice:
            return None
        partitioned_df = sampled_df.repartitionByRange(
            math.ceil(sample_size / _SAMPLED_PER_TASK), *sampled_df.columns
        )
        row_number = F.row_number().over(
            Window.partitionBy("device_id", "range").orderBy("cut")
        )
        numbered_df = partitioned_df.withColumn(
            "range", F.spark_partition_id()
        ).withColumn("place", row_number)
        boundaries_df = count_by(
            numbered_df.filter(F.col("place") % samples_per_slice == 0),
            sampled_df.columns,
        )
        slice_id = F.row_number().over(Window.partitionBy("device_id").orderBy("cut"))
        return materialize(boundaries_df.withColumn(SLICE_COLUMN, slice_id), "cuts")
    finally:
        sampled_df.unpersist()


def _with_slices(
    df: DataFrame, sort_key: Column, boundaries_df: DataFrame, last_slice: int
) -> DataFrame:
    """Assign each row to a slice by joining on progressively narrower slice ranges.

    The slice number is the count of the device's boundaries at or before the row. Coarse range
    tables are small enough for Spark to broadcast. A table that is too large to broadcast has
    enough distinct join keys to avoid skew.
    """
    widths = [1]
    while widths[0] * _FAN_OUT <= last_slice:
        widths.insert(0, widths[0] * _FAN_OUT)
    join_condition = F.expr(
        f"device_id = _device AND {SLICE_COLUMN} = _parent"
        " AND (_low IS NULL OR _low <= _position) AND (_high IS NULL OR _position < _high)"
    )
    sliced_df = df.withColumns({"_position": sort_key, SLICE_COLUMN: F.lit(0)})
    for width in widths:
        ranges_df = _slice_ranges(boundaries_df, width)
        slice_columns = {
            SLICE_COLUMN: F.coalesce("_stretch", F.lit(0)),
            _IS_BOUNDARY_COLUMN: F.col("_low").eqNullSafe(F.col("_position")),
            _IS_SPLIT_COLUMN: F.col("_stretch").isNotNull(),
        }
        sliced_df = sliced_df.join(ranges_df, join_condition, "left").withColumns(
            slice_columns
        )
        sliced_df = sliced_df.drop(*ranges_df.columns)
    return sliced_df.drop("_position")


def _slice_ranges(boundaries_df: DataFrame, width: int) -> DataFrame:
    """Compute the bounds of each range of ``width`` slices, for devices with multiple ranges."""
    boundary_range_id = (F.col(SLICE_COLUMN) / width).cast("int")
    range_id = F.col("_stretch")
    ranges_df = (
        boundaries_df.filter(F.col(SLICE_COLUMN) % width == 0)
        .withColumn(
            "_stretch", F.explode(F.array(boundary_range_id - 1, boundary_range_id))
        )
        .groupBy(F.col("device_id").alias("_device"), "_stretch")
        .agg(
            F.max(F.when(range_id == boundary_range_id, F.col("cut"))).alias("_low"),
            F.max(F.when(range_id < boundary_range_id, F.col("cut"))).alias("_high"),
        )
    )
    return materialize(
        ranges_df.withColumn("_parent", (range_id / _FAN_OUT).cast("int")), "stretches"
    )
