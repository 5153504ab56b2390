"""Prune candidate pairs with exact upper bounds on feature overlap, without comparing their texts.

A text's overlap with another component is at most the number of its features that occur in any
other component. In addition, if each feature flips one bit of a bitmap, the Hamming distance of two
bitmaps is at most the number of features in which the texts differ (Sandes, Teodoro and Melo,
"Bitmap filter: speeding up exact set similarity joins with bitwise operations", 2020).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmere.llm.arrays import to_list_array, mix64, offsets, next_power_of_two
from voltmere.llm.frames import annotate, stored

_FEATURES_PER_LONG = 16
_FEATURES_SCHEMA = "features array<long>, size long, bitmap array<long>"


@dataclass(frozen=True)
class OverlapFilter:
    """A prefilter that checks a necessary condition for two texts to be similar.

    ``features`` returns the feature hashes of a batch of texts and the count per text. ``suffices``
    checks whether an intersection size meets the similarity threshold for two set sizes. It must be
    monotonic: a larger intersection or smaller sets must never turn a match into a non-match.
    """

    features: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
    suffices: Callable[[Column, Column, Column], Column]

    def narrow(self, members: DataFrame, items: DataFrame) -> DataFrame:
        """Return the members that could still match another component, each with its ``sketch``.

        This eliminates, in linear time, buckets whose texts collide only because they quote the
        same passage or follow the same template.
        """
        texts = items.join(members.select("node").distinct(), "node").select(
            "node", "item.text"
        )
        node_features = stored(
            annotate(texts, self._describe, _FEATURES_SCHEMA).drop("text"), "features"
        )
        columns = "bucket", "node", F.struct("count", "size", "bitmap").alias("sketch")
        return self._hopeful(members, node_features).select(*columns)

    def admits(self, left: Column, right: Column) -> Column:
        """Check from their sketches whether two texts in different components could be similar."""
        sizes = left["size"], right["size"]
        bitmap_bound = (
            sum(sizes) - _hamming_distance(left["bitmap"], right["bitmap"])
        ) / 2
        count_bound = F.least(left["count"], right["count"])
        return self.suffices(count_bound, *sizes) & self.suffices(bitmap_bound, *sizes)

    def _hopeful(self, members: DataFrame, node_features: DataFrame) -> DataFrame:
        """Keep members whose cross-component feature ``count`` allows a match in their bucket."""
        shared_features = self._crossing(
            members.select("node", "component").distinct(), node_features
        )
        n_shared, size = F.col("count"), F.col("size")
        shared_counts = (
            shared_features.groupBy("node").count().join(node_features, "node")
        )
        eligible_nodes = shared_counts.filter(
            self.suffices(n_shared, size, n_shared)
        ).drop("features")
        candidates = members.select("bucket", "node").join(
            stored(eligible_nodes, "hopeful"), "node"
        )
        min_sizes = stored(
            candidates.groupBy("bucket").agg(F.min(size).alias("least")), "buckets"
        )
        with_min_size = candidates.join(min_sizes, "bucket")
        return with_min_size.filter(
            self.suffices(n_shared, size, F.greatest("least", n_shared))
        )

    def _crossing(self, members: DataFrame, node_features: DataFrame) -> DataFrame:
        """Return one row for each feature of a member that also occurs in another component."""
        member_features = members.join(node_features, "node")
        member_features = member_features.select(
            "node", "component", F.explode("features").alias("feature")
        )
        is_shared = (F.min("component") != F.max("component")).alias("crosses")
        shared_features = stored(
            member_features.groupBy("feature").agg(is_shared).filter("crosses"),
            "crossing",
        )
        return member_features.join(shared_features, "feature")

    def _describe(
        self, texts: list[bytes]
    ) -> tuple[pa.ListArray, np.ndarray, pa.ListArray]:
        hashes, sizes = self.features(texts)
        n_longs = next_power_of_two(sizes // _FEATURES_PER_LONG + 1).view(np.int64)
        bit_indices = mix64(hashes).view(np.int64) & np.repeat(64 * n_longs - 1, sizes)
        bitmaps = np.zeros(n_longs.sum(), np.int64)
        long_indices = np.repeat(offsets(n_longs)[:-1], sizes) + bit_indices // 64
        np.bitwise_xor.at(bitmaps, long_indices, 1 << bit_indices % 64)
        return (
            to_list_array(hashes.view(np.int64), sizes),
            sizes,
            to_list_array(bitmaps, n_longs),
        )


def _hamming_distance(left: Column, right: Column) -> Column:
    """Count the bits that differ between two bitmaps.

    A bitmap twice as long as the other is XOR-folded in half. Larger length ratios return 0, which
    is a trivial lower bound.
    """
    min_length = F.least(F.size(left), F.size(right))

    def add_differing_bits(acc: Column, index: Column) -> Column:
        upper_half = F.coalesce(
            F.get(left, index + min_length), F.get(right, index + min_length), F.lit(0)
        )
        return acc + F.bit_count(
            left[index].bitwiseXOR(right[index]).bitwiseXOR(upper_half)
        )

    distance = F.aggregate(
        F.sequence(F.lit(0), min_length - 1), F.lit(0), add_differing_bits
    )
    return F.when(F.size(left) + F.size(right) <= 3 * min_length, distance).otherwise(0)
