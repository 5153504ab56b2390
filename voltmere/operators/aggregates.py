"""Grouped counts, means and shares. All use partial aggregation before the shuffle."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltmere.functions.conditions import valid_level

LEVEL_TOTAL_COLUMNS = ("records", "level_sum", "levels")


def level_totals() -> list[Column]:
    """Return additive aggregates: the row count and the sum and count of valid battery levels."""
    totals = (F.count("*"), F.sum(valid_level()), F.count(valid_level()))
    return [total.alias(name) for total, name in zip(totals, LEVEL_TOTAL_COLUMNS)]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in columns]


def count_by(
    df: DataFrame, keys: Sequence[str], output_col: str = "records"
) -> DataFrame:
    """Count rows per group. Null keys are grouped like any other value."""
    return df.groupBy(*keys).agg(F.count("*").alias(output_col))


def distinct_devices_by(
    df: DataFrame, keys: Sequence[str], output_col: str = "unique_devices"
) -> DataFrame:
    """Return the exact distinct device count per group."""
    return df.groupBy(*keys).agg(F.count_distinct("device_id").alias(output_col))


def average_by(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Average the non-null values of ``column`` per group, as ``avg_<column>``."""
    return df.groupBy(*keys).agg(F.avg(column).alias(f"avg_{column}"))


def reaggregate(
    view: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str] = (),
    means: Sequence[str] = (),
) -> DataFrame:
    """Roll up an aggregated view as a dashboard does, summing ``sums`` and averaging ``means``.

    ``groups`` counts the input rows per group. Summed distinct counts and unweighted means of means
    are not accurate at the coarser grain; compute exact values from the fact table instead.
    """
    return view.groupBy(*keys).agg(
        F.count("*").alias("groups"),
        *sum_columns(*sums),
        *(F.avg(name).alias(name) for name in means),
    )


def share_within(
    totals: DataFrame,
    keys: Sequence[str],
    measure: str,
    output_col: str = "pct",
    whole: float = 100.0,
) -> DataFrame:
    """Add each pre-aggregated row's share of its group's total ``measure``, scaled to ``whole``."""
    group_total = F.sum(measure).over(Window.partitionBy(*keys))
    return totals.withColumn(
        output_col, F.try_divide(whole * F.col(measure), group_total)
    )


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables by column name, prepending ``label_col`` with each row's source table name."""
    labelled = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def table_size(df: DataFrame) -> DataFrame:
    """Return a single row with the table's ``row_count`` and ``column_count``."""
    return df.agg(
        F.count("*").alias("row_count"), F.lit(len(df.columns)).alias("column_count")
    )


def stage_counts(**stages: DataFrame) -> DataFrame:
    """Return the row and column counts for each named pipeline stage."""
    return union_with_label(
        {name: table_size(df) for name, df in stages.items()}, "stage"
    )
