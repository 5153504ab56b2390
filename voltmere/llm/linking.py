"""Cluster similar items from candidate buckets without enumerating every pair in a bucket.

Every member is first verified against the most central member of its bucket, which connects a
cluster of near duplicates with about one comparison per member. After that, only pairs from
different groups can change the result. In each bucket that still spans several groups, some members
outside the largest group are sampled as pivots, compared with the other groups and then removed.
The number of pivots grows with each pass until no bucket spans multiple groups. The resulting
groups are identical to those of an all-pairs comparison.

Per-bucket lookup tables are aggregated and materialised before each join, so that adaptive query
execution can split a skewed bucket of any size.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltmere.llm.components import connected_components, with_component
from voltmere.llm.frames import stored
from voltmere.llm.overlap import OverlapFilter
from voltmere.llm.tiles import TiledMatcher

PIVOT_GROWTH = 32


def linked_groups(
    members: DataFrame,
    fetch_items: Callable[[DataFrame], DataFrame],
    verify_pairs: Callable[[DataFrame], DataFrame],
    overlap: OverlapFilter | TiledMatcher | None = None,
) -> DataFrame:
    """Return the ``connected_components`` of verified pairs in ``members`` (``bucket``, ``node``).

    ``fetch_items`` maps a DataFrame of nodes to ``node`` and ``item``, the payload to compare.
    ``verify_pairs`` filters a DataFrame to the rows whose ``left`` and ``right`` items are similar.
    ``overlap`` applies after the first pass: an ``OverlapFilter`` (for items with a ``text``)
    prunes most candidate pairs, while a ``TiledMatcher`` (for lines) replaces ``verify_pairs``.
    """
    candidates = _filter_multi_member_buckets(members)
    items = stored(fetch_items(candidates.select("node").distinct()), "items")

    def find_edges(pairs: DataFrame) -> DataFrame:
        left = items.select(F.col("node").alias("pivot"), F.col("item").alias("left"))
        right = items.select("node", F.col("item").alias("right"))
        item_pairs = (
            pairs.select("pivot", "node")
            .distinct()
            .join(left, "pivot")
            .join(right, "node")
        )
        return stored(verify_pairs(item_pairs).select("node", "pivot"), "links")

    non_pivots = candidates.filter("node != pivot")
    groups = connected_components(find_edges(non_pivots))
    pending = _filter_multi_group_buckets(
        non_pivots.filter("size > 2").select("bucket", "node"), groups
    )
    if pending.isEmpty():
        return groups
    if isinstance(overlap, TiledMatcher):
        return _merge_groups_by_tiling(pending, items, groups, overlap)
    if overlap:
        pending = _filter_multi_group_buckets(
            stored(overlap.narrow(pending, items), "members"), groups
        )
    pivot_quota = 1
    while not pending.isEmpty():
        pivot_quota *= PIVOT_GROWTH
        is_sampled = (
            F.pmod(F.xxhash64("node", F.lit(pivot_quota)), F.col("outsiders"))
            < pivot_quota
        )
        pending = pending.withColumn("is_pivot", F.col("is_outsider") & is_sampled)
        if not (
            new_edges := find_edges(_generate_pivot_pairs(pending, overlap))
        ).isEmpty():
            groups = connected_components(groups.union(new_edges))
        pending = pending.filter(
            ~F.col("is_pivot") & (F.col("outsiders") > pivot_quota)
        )
        pending = _filter_multi_group_buckets(pending, groups)
    return groups


def _merge_groups_by_tiling(
    pending: DataFrame, items: DataFrame, groups: DataFrame, matcher: TiledMatcher
) -> DataFrame:
    """Merge groups with one stripe as pivots, then prune and fully compare unresolved buckets."""
    new_edges, remaining = matcher.first_links(matcher.deal(pending, items))
    groups = connected_components(groups.union(new_edges))
    pending = _filter_multi_group_buckets(stored(remaining, "members"), groups)
    if not pending.isEmpty():
        pending = _filter_multi_group_buckets(
            matcher.narrow(matcher.deal(pending, items)), groups
        )
    if not pending.isEmpty():
        groups = connected_components(
            groups.union(matcher.all_links(matcher.deal(pending, items)))
        )
    return groups


def _filter_multi_member_buckets(members: DataFrame) -> DataFrame:
    """Drop single-member buckets and add each bucket's ``size`` and initial ``pivot``.

    The pivot is the member whose buckets have the largest total size, so it is likely to be closest
    to the original that the others were copied from.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    candidates = stored(members.join(stored(sizes, "buckets"), "bucket"), "members")
    total_bucket_size = F.sum("size").over(Window.partitionBy("node"))
    pivots = candidates.withColumn("company", total_bucket_size).groupBy("bucket")
    pivots = pivots.agg(
        F.min(F.struct(-F.col("company"), "node"))["node"].alias("pivot")
    )
    # Materialise, or a later count by bucket would reuse this partitioning and block skew splits.
    return stored(
        candidates.join(stored(pivots, "buckets"), "bucket", "left"), "members"
    )


def _filter_multi_group_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep buckets that span multiple groups and flag the members outside the largest group."""
    if members.isEmpty():
        return members
    stale_columns = ("component", "largest", "outsiders")
    labelled = with_component(members.drop(*stale_columns), groups)
    multi_group_buckets = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("component", "count").alias("largest"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .filter("outsiders > 0")
    )
    joined = labelled.join(stored(multi_group_buckets, "buckets"), "bucket")
    return stored(
        joined.withColumn("is_outsider", F.expr("component != largest")), "members"
    )


def _generate_pivot_pairs(
    pending: DataFrame, overlap: OverlapFilter | None
) -> DataFrame:
    """Pair each pivot with other groups' members in its bucket. Two pivots are paired only once."""
    pivots = pending.filter("is_pivot").select("bucket", F.struct("*").alias("own"))
    is_candidate = F.expr(
        "component != own.component AND (NOT is_pivot OR own.node < node)"
    )
    if overlap:
        is_candidate &= overlap.admits(F.col("own.sketch"), F.col("sketch"))
    return (
        pending.join(pivots, "bucket")
        .filter(is_candidate)
        .selectExpr("own.node AS pivot", "node")
    )
