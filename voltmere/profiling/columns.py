"""Column profiles computed over the full table. Null and NaN are treated as missing."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from voltmere.functions.numbers import FLOATING_TYPES, round_to
from voltmere.functions.text import format_timestamp, quote_identifier
from voltmere.operators.aggregates import count_by
from voltmere.operators.ordering import top_k_per_group
from voltmere.sources.tables import create_metadata_df

# A column whose name contains one of these keywords is a candidate for time-based partitioning.
TIME_KEYWORDS = ("time", "date", "created", "day", "hour")
# Cardinality range in which a column makes a useful clustering key.
MIN_CLUSTER_CARDINALITY = 2
MAX_CLUSTER_CARDINALITY = 50
# 2^14 HyperLogLog registers: 0.8% standard error, and nearly exact below 1,000 distinct values.
SKETCH_PRECISION = 14

# Unpivoted values share one table, with a typed value column (slot) for each type family.
_SLOT_TYPES = {
    "text": "string",
    "whole": "bigint",
    "number": "double",
    "flag": "boolean",
    "clock": "timestamp_ntz",
}
_SLOT_OF_TYPE = {
    **dict.fromkeys(("tinyint", "smallint", "int", "bigint"), "whole"),
    **dict.fromkeys(FLOATING_TYPES, "number"),
    "boolean": "flag",
    "timestamp_ntz": "clock",
}


def describe_schema(table: DataFrame) -> DataFrame:
    """Return each column's name, 1-based position and declared type."""
    columns = (
        (name, position, dtype)
        for position, (name, dtype) in enumerate(table.dtypes, start=1)
    )
    return create_metadata_df(
        table.sparkSession,
        columns,
        "column_name string, position int, data_type string",
    )


def null_profile(table: DataFrame) -> DataFrame:
    """Return the columns whose missing rate rounds to at least 0.01%, highest first."""
    missing_counts = _aggregate_per_column(
        table, missing_rows="count(*) - count({})", rows="count(*)"
    )
    missing_pct = round_to(F.try_divide(100.0 * F.col("missing_rows"), "rows"), 2)
    return (
        missing_counts.select(
            "column_name", "missing_rows", missing_pct.alias("missing_pct")
        )
        .filter(F.col("missing_pct") > 0)
        .orderBy(F.desc("missing_pct"), "column_name")
    )


def approx_cardinality(table: DataFrame) -> DataFrame:
    """Compute each column's exact non-missing count and approximate distinct count in one scan."""
    value_exprs = {
        quote_identifier(name): _value_or_null_sql(name, dtype)
        for name, dtype in table.dtypes
    }
    hashes = table.selectExpr(
        *(
            f"if({expr} IS NULL, NULL, xxhash64({expr})) {name}"
            for name, expr in value_exprs.items()
        )
    )
    return _aggregate_per_column(
        hashes,
        value_count="count({})",
        approx_distinct=f"hll_sketch_estimate(hll_sketch_agg({{}}, {SKETCH_PRECISION}))",
    )


def partition_candidates(table: DataFrame, order_by: str = "id") -> DataFrame:
    """Return columns with temporal names, their type and first non-null value by ``order_by``."""
    candidates = [
        (name, dtype) for name, dtype in table.dtypes if _has_temporal_name(name)
    ]
    if not candidates:
        schema = "column_name string, data_type string, example string"
        return create_metadata_df(table.sparkSession, [], schema)

    def describe_column(name: str, dtype: str) -> Column:
        value = F.col(quote_identifier(name))
        sort_struct = F.struct(F.col(order_by).alias("place"), value.alias("value"))
        first_value = F.min(F.when(value.isNotNull(), sort_struct))["value"]
        example = (
            format_timestamp(first_value)
            if dtype == "timestamp_ntz"
            else first_value.cast("string")
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            example.alias("example"),
        )

    examples = F.array(*(describe_column(name, dtype) for name, dtype in candidates))
    return table.agg(examples.alias("examples")).select(F.inline("examples"))


def value_counts(table: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each value in each column.

    Each value is stored in the slot for its type; a row with all slots null counts missing values.
    Each type family is scanned and aggregated separately, which keeps the grouping keys narrow
    while reading each column only once.
    """
    columns_by_slot = defaultdict(list)
    for name, dtype in table.dtypes:
        slot = _SLOT_OF_TYPE.get(dtype, "text")
        columns_by_slot[slot].append(
            f"CAST({_value_or_null_sql(name, dtype)} AS {_SLOT_TYPES[slot]}) AS {quote_identifier(name)}"
        )

    def count_slot_values(slot: str, columns: list[str]) -> DataFrame:
        unpivoted = table.selectExpr(*columns).unpivot([], None, "column_name", slot)
        slot_exprs = (
            n if n == slot else f"CAST(NULL AS {t}) AS {n}"
            for n, t in _SLOT_TYPES.items()
        )
        counts = count_by(unpivoted, ["column_name", slot], "occurrences")
        return counts.selectExpr("column_name", *slot_exprs, "occurrences")

    return reduce(
        DataFrame.union,
        (count_slot_values(*group) for group in columns_by_slot.items()),
    )


def top_values(table: DataFrame, k: int = 3) -> DataFrame:
    """Return each column's ``k`` most frequent values, breaking ties by ascending value."""
    return _top_k_values(value_counts(table), k).select(
        "column_name", *_ranked_value_columns()
    )


def cluster_candidates(
    table: DataFrame,
    min_distinct: int = MIN_CLUSTER_CARDINALITY,
    max_distinct: int = MAX_CLUSTER_CARDINALITY,
    k: int = 3,
) -> DataFrame:
    """Return the top ``k`` values of columns with cardinality in ``[min_distinct, max_distinct]``.

    Sketches over all rows first prune columns estimated at more than twice ``max_distinct``, which
    avoids shuffling ids and timestamps. The remaining columns are then counted exactly.
    """
    low_cardinality = approx_cardinality(table).filter(
        F.col("approx_distinct") <= 2 * max_distinct
    )
    candidate_columns = [
        quote_identifier(row.column_name) for row in low_cardinality.collect()
    ]
    pruned = table.select(*candidate_columns) if candidate_columns else table.limit(0)
    counts = _top_k_values(value_counts(pruned), max_distinct + 1).withColumn(
        "distinct_values", F.count("*").over(Window.partitionBy("column_name"))
    )
    candidates = counts.filter(
        F.col("distinct_values").between(min_distinct, max_distinct)
        & (F.col("rank") <= k)
    )
    return candidates.select("column_name", "distinct_values", *_ranked_value_columns())


def column_stats(table: DataFrame) -> DataFrame:
    """Compute counts for each column, plus the mode, mean, min and max where its type allows."""
    number = F.coalesce("number", F.col("whole").cast("double"))
    occurrences = F.col("occurrences")
    label = F.coalesce("text", F.col("flag").cast("string"))
    mode_sort_key = F.when(
        label.isNotNull(), F.struct(-occurrences, label.alias("label"))
    )
    value_count = F.sum(F.when(_has_value(), occurrences).otherwise(0))
    return _counts_by_column(table).agg(
        value_count.alias("value_count"),
        F.count_if(_has_value()).alias("distinct_values"),
        F.min(mode_sort_key)["label"].alias("top_value"),
        F.try_divide(F.sum(number * occurrences), value_count).alias("mean_value"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
        F.min("clock").alias("min_time"),
        F.max("clock").alias("max_time"),
    )


def key_profile(table: DataFrame) -> DataFrame:
    """Count missing and distinct values per column and flag partition and clustering candidates."""
    counts = _counts_by_column(table).agg(
        F.sum("occurrences").alias("table_rows"),
        F.sum(F.when(_has_value(), 0).otherwise(F.col("occurrences"))).alias(
            "missing_rows"
        ),
        F.count_if(_has_value()).alias("distinct_values"),
    )
    dtype_by_name = F.map_from_arrays(
        *(F.lit(list(part)) for part in zip(*table.dtypes))
    )
    name = F.col("column_name")
    distinct_count = F.col("distinct_values")
    return counts.select(
        name,
        dtype_by_name[name].alias("data_type"),
        "table_rows",
        "missing_rows",
        distinct_count,
        name.isin(*filter(_has_temporal_name, table.columns)).alias(
            "partition_candidate"
        ),
        distinct_count.between(MIN_CLUSTER_CARDINALITY, MAX_CLUSTER_CARDINALITY).alias(
            "cluster_candidate"
        ),
    )


def _has_temporal_name(name: str) -> bool:
    return any(keyword in name.lower() for keyword in TIME_KEYWORDS)


def _value_or_null_sql(name: str, dtype: str) -> str:
    """Build a SQL expression that selects the column, converting NaN to null."""
    return (
        f"nanvl({quote_identifier(name)}, NULL)"
        if dtype in FLOATING_TYPES
        else quote_identifier(name)
    )


def _has_value() -> Column:
    return F.expr(" OR ".join(f"{slot} IS NOT NULL" for slot in _SLOT_TYPES))


def _aggregate_per_column(table: DataFrame, **agg_templates: str) -> DataFrame:
    """Return one row per column from a single aggregation. ``{}`` in a template is the column."""
    value_exprs = (_value_or_null_sql(name, dtype) for name, dtype in table.dtypes)
    struct_args = (
        ", ".join(
            f"'{alias}', {template.format(expr)}"
            for alias, template in agg_templates.items()
        )
        for expr in value_exprs
    )
    structs = ", ".join(f"named_struct({args})" for args in struct_args)
    totals = table.selectExpr(f"array({structs}) AS totals")
    return totals.select(F.posexplode("totals")).select(
        F.lit(table.columns)[F.col("pos")].alias("column_name"), "col.*"
    )


def _counts_by_column(table: DataFrame) -> GroupedData:
    """Group value counts by column, with a group for every column even if the table is empty."""
    zero_counts = describe_schema(table).select(
        "column_name", F.lit(0).alias("occurrences")
    )
    return (
        value_counts(table)
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
    )


def _top_k_values(counts: DataFrame, k: int) -> DataFrame:
    """Return each column's ``k`` most frequent values with their ``rank``."""
    sort_keys = [F.desc("occurrences"), *_SLOT_TYPES]
    return top_k_per_group(counts.filter(_has_value()), ["column_name"], sort_keys, k)


def _ranked_value_columns() -> list[Column | str]:
    int_text = F.col("whole").cast("string")
    bool_text = F.col("flag").cast("string")
    text = F.coalesce("text", int_text, bool_text, format_timestamp(F.col("clock")))
    return [
        "rank",
        text.alias("text_value"),
        F.col("number").alias("number_value"),
        "occurrences",
    ]
