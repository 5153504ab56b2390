"""Sorting, top-k, running totals and exact quantiles that never send a large group to one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_by(df: DataFrame, keys: Sequence[str], descending: bool = False) -> DataFrame:
    """Sort by ``keys`` with nulls last, breaking ties by partition id to avoid skew."""
    direction = F.desc_nulls_last if descending else F.asc_nulls_last
    return df.orderBy(*map(direction, keys), F.spark_partition_id())


def top_k(df: DataFrame, measure: str, tiebreaker: str, k: int = 3) -> DataFrame:
    """Return the ``k`` rows with the highest ``measure``, breaking ties by lowest ``tiebreaker``."""
    return df.orderBy(F.desc(measure), tiebreaker).limit(k)


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``rank`` column.

    Spark applies the limit in every task before the shuffle, so a group may be of any size.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group with all of its columns."""
    return top_k_per_group(df, group_by, order_by, 1).drop("rank")


def head_rows(df: DataFrame, n: int, order_by: str = "id") -> DataFrame:
    """Return the first ``n`` rows by a non-null sort key, with a 1-based ``position`` column."""
    position = F.row_number().over(Window.orderBy(order_by))
    return df.orderBy(order_by).limit(n).select(position.alias("position"), "*")


def with_cumulative_counts(
    histogram_df: DataFrame, group_by: Sequence[str], value: Column, block: Column
) -> DataFrame:
    """Add cumulative and total ``records`` counts within each group.

    ``rows_before`` sums the records with a lower ``value``, and ``rows_total`` sums the whole group.
    ``block`` must be non-decreasing in ``value`` and should have at most a few thousand distinct
    values. Blocks are aggregated first and then sorted separately, so no task sorts a whole group.
    """
    keys = [*group_by, "_block"]
    bucketed_df = histogram_df.withColumn("_block", block)
    group_window = Window.partitionBy(*group_by)
    # A struct key is never null, so the join adds no null filter to either side. Both sides can
    # then reuse one shuffle of the histogram instead of each scanning the fact table.
    join_key = F.struct(*keys).alias("_place")
    offsets_df = (
        bucketed_df.groupBy(*keys)
        .agg(F.sum("records").alias("records"))
        .select(
            join_key,
            F.sum("records")
            .over(group_window.orderBy("_block"))
            .alias("_through_block"),
            F.sum("records").over(group_window).alias("rows_total"),
        )
    )
    remaining_in_block = F.sum("records").over(
        Window.partitionBy("_place").orderBy(value.desc())
    )
    return (
        bucketed_df.select("*", join_key)
        .join(offsets_df, "_place")
        .withColumn("rows_before", F.col("_through_block") - remaining_in_block)
        .drop("_place", "_block", "_through_block")
    )


def rank_descending(df: DataFrame, measure: Column, block: Column) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows with a greater ``measure``, so ties share a rank.

    ``block`` buckets the measure, as in :func:`with_cumulative_counts`.
    """
    ranked_df = with_cumulative_counts(
        df.withColumn("records", F.lit(1)), [], -measure, -block
    )
    return ranked_df.select(*df.columns, (F.col("rows_before") + 1).alias("rank"))


def value_at_rank(column: str, rank_func: Callable[[Column], Column]) -> Column:
    """Build an aggregate for the value at 1-based rank ``rank_func(n)`` among ``n`` records.

    Apply it to the output of :func:`with_cumulative_counts`.
    """
    reaches_rank = F.col("rows_before") + F.col("records") >= rank_func(
        F.col("rows_total")
    )
    return F.min(F.when(reaches_rank, F.col(column)))


def exact_median(column: str) -> Column:
    """Build an exact median aggregate, averaging the two middle values for an even count.

    Apply it to the output of :func:`with_cumulative_counts`.
    """
    return (
        value_at_rank(column, lambda n: n / 2)
        + value_at_rank(column, lambda n: (n + 1) / 2)
    ) / 2


def exact_percentiles(column: str, percentiles: Mapping[str, int]) -> list[Column]:
    """Build nearest-rank percentile aggregates, aliased by the keys of ``percentiles``.

    Apply them to the output of :func:`with_cumulative_counts`.
    """
    return [
        value_at_rank(column, lambda n, percent=percent: n * percent / 100).alias(name)
        for name, percent in percentiles.items()
    ]
