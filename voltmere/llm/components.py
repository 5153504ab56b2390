"""Distributed connected components for graphs too large for one machine.

Each task contracts its local edges into stars. While stars from different tasks still overlap,
they are rewired by the large-star and small-star steps of Kiveris et al. ("Connected components in
MapReduce and beyond", 2014) and contracted again. Each iteration is materialised to shared storage.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmere.llm.arrays import batch_by_size
from voltmere.llm.frames import stored


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, the smallest node reachable from it.

    ``edges`` must have two non-null long columns. It is read twice, so materialise it first.
    """
    num_partitions = max(1, math.ceil(edges.count() / links_per_task))
    contract = partial(_contract_local_components, limit=links_per_task)
    while True:
        contracted = edges.coalesce(num_partitions).mapInArrow(
            contract, "node long, component long"
        )
        stars = stored(contracted, "components")
        if _are_disjoint_stars(stars):
            return stars
        edges = _small_star(stored(_large_star(stars), "components"))


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``node``, defaulting to the node itself if it has no match."""
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def union_roots(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Union the root pairs in ``edges`` (2 x n) and return each index's root. Mutates ``roots``."""
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots


def _contract_local_components(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for batch_group in batch_by_size(batches, limit, len):
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(batch_group).columns
        ]
        nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        roots = union_roots(np.arange(len(nodes)), node_indices.reshape(2, -1))
        is_leaf = nodes != nodes[roots]
        yield pa.record_batch(
            {"node": nodes[is_leaf], "component": nodes[roots[is_leaf]]}
        )


def _are_disjoint_stars(stars: DataFrame) -> bool:
    """Return whether every leaf has exactly one root and no root is also a leaf."""
    roles = stars.select(
        F.posexplode(F.array("component", "node")).alias("is_leaf", "node")
    )
    counts = roles.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("n")
    )
    return counts.filter("is_leaf = 1 AND n > 1").count() == 0


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    # Materialise this side so adaptive execution can split a join skewed by a high-degree root.
    min_neighbours = edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("component").alias("least")
    )
    return stored(min_neighbours, "neighbours")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined = edges.join(_min_neighbours(edges, "component"), "component", "left")
    return joined.select(
        "node", F.coalesce("least", "component").alias("component")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_min_neighbours(edges, "node"), "node")
    leaf = F.when(F.col("component") == F.col("least"), F.col("node")).otherwise(
        F.col("component")
    )
    return joined.select(
        leaf.alias("node"), F.col("least").alias("component")
    ).distinct()
