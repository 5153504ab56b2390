"""Tests for connected components and clustering from candidate buckets."""

import random
from itertools import combinations, pairwise

from pyspark.sql import functions as F

from tests.llm import plain
from voltmere.llm.components import connected_components
from voltmere.llm.linking import linked_groups
from voltmere.sources.tables import create_metadata_df


def get_relabeled_nodes(component_ids: dict) -> list[tuple]:
    return sorted((node, root) for node, root in component_ids.items() if node != root)


def test_connected_components_across_multiple_tasks(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(-500, 500), 400)
    edges = [*pairwise(nodes[:60]), *((nodes[60], leaf) for leaf in nodes[60:200])]
    edges += [tuple(rng.choices(nodes[200:], k=2)) for _ in range(100)]
    rng.shuffle(edges)
    components_df = connected_components(
        create_metadata_df(spark, edges, "a long, b long"), links_per_task=80
    )
    assert sorted(components_df.collect()) == get_relabeled_nodes(
        plain.components(nodes, edges)
    )


def link_close_values(spark, members, values, pair_counts):
    """Link nodes whose values differ by at most 1, recording each pass's candidate pair count."""
    items_df = create_metadata_df(spark, values.items(), "node long, item long")

    def verify(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df.filter(F.abs(F.col("left") - F.col("right")) <= 1)

    members_df = create_metadata_df(spark, members, "bucket long, node long")
    return sorted(
        linked_groups(
            members_df, lambda nodes_df: nodes_df.join(items_df, "node"), verify
        ).collect()
    )


def test_finds_all_links_in_buckets_with_many_clusters(spark):
    rng = random.Random(2)
    values = {node: rng.randrange(400) for node in range(300)}
    buckets = [rng.sample(sorted(values), size) for size in (150, 40, 5, 3, 3, 2, 2, 1)]
    members = [(bucket, node) for bucket, nodes in enumerate(buckets) for node in nodes]
    pairs = [pair for nodes in buckets for pair in combinations(nodes, 2)]
    edges = [(a, b) for a, b in pairs if abs(values[a] - values[b]) <= 1]
    assert link_close_values(spark, members, values, []) == get_relabeled_nodes(
        plain.components(values, edges)
    )


def test_large_cluster_requires_few_comparisons_per_node(spark):
    values = dict.fromkeys(range(3000), 7) | {3000: 90, 3001: 91}
    pair_counts = []
    actual = link_close_values(
        spark, [(b, node) for b in range(3) for node in values], values, pair_counts
    )
    assert actual == [*((node, 0) for node in range(1, 3000)), (3001, 3000)]
    assert sum(pair_counts) < 4 * len(values)
