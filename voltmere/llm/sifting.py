"""Refine candidate buckets of lines with a word bitmap filter before comparing any texts.

Dissimilar lines can share a bucket by chance or because they quote the same passage. Each word
flips one bit of its line's bitmap, so the Hamming distance between two bitmaps is a lower bound on
the number of differing words. This prunes most false positives and never drops a similar pair.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmere.llm.arrays import mix64, segment_ids
from voltmere.llm.blocks import hash_words
from voltmere.llm.components import union_roots
from voltmere.llm.frames import annotate, stored

MAX_REFINABLE_BUCKET_SIZE = 2048

_BITMAP_LONGS = 8
_MIN_PARTITIONS = 256
_MEMBERS_PER_PARTITION = 1 << 16


def refine_buckets(
    members: DataFrame, lines: DataFrame, min_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return smaller buckets that preserve all similar pairs, along with the candidate ``lines``.

    A bucket with more than ``MAX_REFINABLE_BUCKET_SIZE`` members has too many pairs for one task.
    It is returned unchanged, and ``linked_groups`` handles it without enumerating its pairs.
    """

    def refine_partition(partition: pa.Table) -> pa.Table:
        return _split_into_components(min_percent, partition)

    counts_df = stored(members.groupBy("bucket").count().filter("count > 1"), "buckets")
    collisions_df = stored(members.join(counts_df, "bucket"), "members")
    candidate_nodes_df = collisions_df.select("node").distinct().hint("shuffle_hash")
    candidates_df = stored(lines.join(candidate_nodes_df, "node"), "lines", "zstd")
    bitmaps_df = annotate(candidates_df, _build_bitmaps, "bitmap binary").drop("text")
    is_small = F.col("count") <= MAX_REFINABLE_BUCKET_SIZE
    num_partitions = _MIN_PARTITIONS + collisions_df.count() // _MEMBERS_PER_PARTITION
    small_buckets_df = (
        collisions_df.filter(is_small).drop("count").join(bitmaps_df, "node")
    )
    grouped = small_buckets_df.withColumn(
        "part", F.pmod(F.xxhash64("bucket"), F.lit(num_partitions))
    ).groupBy("part")
    sub_buckets_df = grouped.applyInArrow(refine_partition, "bucket long, node long")
    refined_df = sub_buckets_df.union(
        collisions_df.filter(~is_small).select("bucket", "node")
    )
    return stored(refined_df.distinct(), "members"), candidates_df


def _build_bitmaps(lines: list[bytes]) -> tuple[list[bytes]]:
    hashes, sizes = hash_words(lines)
    bits = (mix64(hashes) % (64 * _BITMAP_LONGS)).view(np.int64)
    bitmaps = np.zeros(len(lines) * _BITMAP_LONGS, np.int64)
    np.bitwise_xor.at(
        bitmaps, segment_ids(sizes) * _BITMAP_LONGS + bits // 64, 1 << bits % 64
    )
    return ([bitmap.tobytes() for bitmap in bitmaps.reshape(len(lines), -1)],)


def _split_into_components(min_percent: int, members: pa.Table) -> pa.Table:
    """Split each bucket into the connected components of its candidate pairs.

    Each component becomes a bucket keyed by its smallest node. Its spanning edges, which are fewer
    than its members, also become two-node buckets. These connect a chain of similar lines in one
    pass, which comparing against a single pivot cannot do.
    """
    members = members.sort_by([("bucket", "ascending"), ("size", "ascending")])
    buckets, nodes, sizes = (
        members[name].to_numpy() for name in ("bucket", "node", "size")
    )
    bitmaps = np.frombuffer(b"".join(members["bitmap"].to_numpy()), np.uint64)
    bitmaps = bitmaps.reshape(-1, _BITMAP_LONGS)
    roots = np.arange(len(nodes))
    active = np.arange(len(nodes))
    step = 0
    edges = np.arange(len(nodes)) + np.zeros((2, 1), np.int64)
    while len(active):
        step += 1
        active = active[active + step < len(nodes)]
        passes_length_filter = 100 * sizes[active] >= min_percent * sizes[active + step]
        active = active[
            passes_length_filter & (buckets[active] == buckets[active + step])
        ]
        left = active[roots[active] != roots[active + step]]
        hamming_distances = np.bitwise_count(bitmaps[left] ^ bitmaps[left + step]).sum(
            1, np.int64
        )
        max_overlap = (sizes[left] + sizes[left + step] - hamming_distances) // 2
        left = left[100 * max_overlap >= min_percent * sizes[left + step]]
        if len(left):
            pairs = np.stack((left, left + step))
            merged_roots, first_indices = np.unique(
                roots[pairs].max(axis=0), return_index=True
            )
            edges[:, merged_roots] = pairs[:, first_indices]
            roots = union_roots(roots, roots[pairs])
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    component_sizes = np.bincount(roots)[roots]
    low, high = np.sort(
        nodes[edges[:, (edges[0] != edges[1]) & (component_sizes > 2)]], axis=0
    )
    edge_buckets = mix64(mix64(low.astype(np.uint64)) + high.astype(np.uint64)).view(
        np.int64
    )
    return pa.table(
        {
            "bucket": np.concatenate(
                (min_nodes[roots[component_sizes > 1]], edge_buckets, edge_buckets)
            ),
            "node": np.concatenate((nodes[component_sizes > 1], low, high)),
        }
    )
