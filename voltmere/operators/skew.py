"""Skew-aware joins and deduplication that detect hot keys by sampling the key columns.

Sampling only affects load balancing, never the results.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmere.operators.aggregates import count_by
from voltmere.sources.tables import create_metadata_df

HOT_KEY_ROWS_CONF = "spark.voltmere.skew.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
ROWS_PER_TASK_CONF = "spark.voltmere.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000

_SAMPLED_PER_HOT_KEY = 64
_SALT_COLUMN = "_salt"


def get_hot_key_threshold(df: DataFrame) -> int:
    """Return the session's minimum row count for a key to be considered hot."""
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def compute_num_partitions(df: DataFrame) -> int:
    """Return a shuffle partition count that bounds the rows per task. Triggers a count of ``df``."""
    conf = df.sparkSession.conf
    required_partitions = math.ceil(
        df.count() / int(conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))
    )
    return max(required_partitions, int(conf.get("spark.sql.shuffle.partitions")))


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate wide rows with a mostly unique ``key``, using bounded memory per task.

    A plain ``distinct`` builds a hash table over a whole input split, and then over a fixed
    fraction of the table. Here only rows with hot keys, which benefit from partial aggregation,
    are deduplicated before the shuffle.
    """
    num_partitions = compute_num_partitions(df)
    hot_keys_df = _allocate_salts(df, key)
    if hot_keys_df is None:
        return df.repartition(num_partitions, key).distinct()
    is_hot = F.col(key).eqNullSafe(F.col("_hot"))
    skewed_df, non_skewed_df = (
        df.join(F.broadcast(hot_keys_df), is_hot, how) for how in ("semi", "anti")
    )
    return (
        non_skewed_df.repartition(num_partitions, key)
        .distinct()
        .union(skewed_df.distinct())
    )


def join_salted(
    facts_df: DataFrame,
    other_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
    salt_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Perform an inner or left join, salting hot values of the first join key across all tasks.

    Fact rows with a hot key are salted by a hash of ``salt_by``, which defaults to ``id``, or all
    columns if there is no ``id``. The salt is deterministic, so later filters are still pushed down
    and retried tasks partition their rows identically. Exact duplicates share a salt and are left
    to adaptive query execution, unless ``salt_by`` includes ``_metadata.row_index``. Hot-key rows
    in ``other_df`` are replicated once per salt. Spark still broadcasts that side if it is small
    enough.

    Keys are sampled eagerly, so filter ``facts_df`` first. If it is expensive to compute, pass the
    upstream DataFrame it derives from as ``sample_from``.
    """
    hot_keys_df = _allocate_salts(
        facts_df if sample_from is None else sample_from, join_keys[0]
    )
    if hot_keys_df is None:
        return facts_df.join(other_df, list(join_keys), how)
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(
            F.broadcast(hot_keys_df),
            F.col(join_keys[0]).eqNullSafe(F.col("_hot")),
            "left",
        )
        return joined_df.withColumn(_SALT_COLUMN, salt).drop(*hot_keys_df.columns)

    row_hash = F.hash(
        *(salt_by or (["id"] if "id" in facts_df.columns else facts_df.columns))
    )
    salted_df = with_salt(
        facts_df.withColumn(_SALT_COLUMN, row_hash), F.pmod(_SALT_COLUMN, num_salts)
    )
    replicated_df = with_salt(other_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*join_keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def _allocate_salts(df: DataFrame, key: str) -> DataFrame | None:
    """Return the hot values of ``key`` and their salt counts, or None if there are none.

    About one salt per shuffle partition is allocated, in proportion to each key's row count. The
    result is capped at the partition count, as no more keys can exceed the average partition size.
    """
    spark = df.sparkSession
    threshold = get_hot_key_threshold(df)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, _SAMPLED_PER_HOT_KEY / threshold)
    key_counts_df = count_by(df.select(key).sample(fraction=fraction, seed=0), [key])
    frequent_keys_df = key_counts_df.filter(F.col("records") >= fraction * threshold)
    hot_key_counts = frequent_keys_df.orderBy(F.desc("records")).take(num_partitions)
    if not hot_key_counts:
        return None
    total_hot_rows = sum(count for _, count in hot_key_counts)
    salt_counts = (
        (value, math.ceil(num_partitions * count / total_hot_rows))
        for value, count in hot_key_counts
    )
    key_type = df.schema[key].dataType.simpleString()
    return create_metadata_df(spark, salt_counts, f"_hot {key_type}, _salts int")
