"""Tiled similarity matching for buckets whose lines span several groups (connected components).

Lines are compared within tasks, which return links without materialising candidate pairs.

A bucket is partitioned into stripes of bounded size, starting with its outsiders: the lines outside
its largest group. A tile compares the outsiders of one stripe with all members of the same or a
later stripe, so most buckets need a single tile. Exact bounds on shared words and bigrams prune
nearly all pairs. The rest are verified by edit distance, unless they are already connected.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmere.llm.arrays import to_list_array, mix64, offsets, segment_ids, find_runs
from voltmere.llm.blocks import hash_bigrams, hash_words
from voltmere.llm.edits import similar_words
from voltmere.llm.frames import stored

_STRIPE_BYTES = 1 << 21
_WORDS_PER_LONG = 8
_LINES_PER_BATCH = 16
_REPORT_COLUMNS = ("words", "low", "high")
_CROSS_GROUP_WORDS_SCHEMA = "bucket long, stripe long, words array<long>"
_REPORT_SCHEMA = (
    f"{_CROSS_GROUP_WORDS_SCHEMA}, low array<long>, high array<long>, route long"
)


@dataclass(frozen=True)
class TiledMatcher:
    """Links items with equal ``is_spelled`` and ``text`` similarity of at least ``min_percent``."""

    min_percent: int
    stripe_lines: int

    def deal(self, members: DataFrame, items: DataFrame) -> DataFrame:
        """Assign each member a ``stripe`` and join it to its item.

        ``stripes`` is the bucket's stripe count, and outsiders go in the first ``outer`` stripes.
        """

        def count_required_stripes(condition: Column) -> Column:
            count = F.count_if(condition)
            size = F.sum(F.when(condition, F.col("bytes")))
            num_stripes = F.ceil(
                F.greatest(count / self.stripe_lines, size / _STRIPE_BYTES)
            )
            return F.greatest(F.least(num_stripes, count), F.lit(1))

        is_outsider = F.col("is_outsider")
        sizes_df = members.join(
            items.select("node", F.length("item.text").alias("bytes")), "node"
        )
        counts = count_required_stripes(is_outsider).alias(
            "outer"
        ), count_required_stripes(~is_outsider).alias("inner")
        striped_df = members.join(
            stored(sizes_df.groupBy("bucket").agg(*counts), "buckets"), "bucket"
        )
        node_hash = F.xxhash64("node")
        last_outer = F.col("outer") - 1
        stripe = F.when(is_outsider, F.pmod(node_hash, "outer")).otherwise(
            last_outer + F.pmod(node_hash, "inner")
        )
        striped_df = striped_df.withColumns(
            {"stripe": stripe, "stripes": last_outer + F.col("inner")}
        )
        return striped_df.join(items.select("node", "item.*"), "node")

    def first_links(self, striped_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the links for the first stripe's outsiders, and the members still to be compared.

        Runs in linear time. It fully resolves most buckets and merges large clusters in the rest.
        """
        is_first = F.expr("is_outsider AND stripe = 0")
        links_df = self._links(
            striped_df, F.when(is_first, F.col("stripes")).otherwise(1)
        )
        return links_df, striped_df.filter(~is_first & (F.col("outer") > 1)).select(
            "bucket", "node"
        )

    def all_links(self, striped_df: DataFrame) -> DataFrame:
        """Return enough links to connect all similar members of each bucket."""
        return self._links(striped_df, F.expr("IF(is_outsider, stripes, `outer`)"))

    def narrow(self, striped_df: DataFrame) -> DataFrame:
        """Keep only members that share enough words with other groups in their bucket.

        This eliminates, in linear time, buckets whose lines only share a quoted passage or a
        template. Words are deduplicated per stripe, so each stripe looks up a word only once.
        """

        def filter_candidates(
            stripe: pa.Table, cross_group_words: pa.Table
        ) -> pa.Table:
            words, sizes = hash_words(stripe["text"].to_pylist())
            is_cross_group = np.isin(
                words.view(np.int64),
                pc.list_flatten(cross_group_words["words"]).to_numpy(),
            )
            return stripe.select(["bucket", "node"]).filter(
                self._hopeful(is_cross_group, sizes)
            )

        stripes = striped_df.groupBy("bucket", "stripe")
        reports = stripes.applyInArrow(_report_words, _REPORT_SCHEMA).groupBy(
            "bucket", "route"
        )
        cross_group_df = stored(
            reports.applyInArrow(_find_cross_group_words, _CROSS_GROUP_WORDS_SCHEMA),
            "crossing",
        )
        cogrouped = stripes.cogroup(cross_group_df.groupBy("bucket", "stripe"))
        return stored(
            cogrouped.applyInArrow(filter_candidates, "bucket long, node long"),
            "members",
        )

    def _links(self, striped_df: DataFrame, num_stripes: Column) -> DataFrame:
        """Find links in the tiles that pair each member's stripe with the first ``num_stripes``."""

        def link_tile(tile: pa.Table) -> pa.Table:
            return self._link_tile(tile)

        replicated_df = striped_df.withColumn(
            "other", F.explode(F.sequence(F.lit(0), num_stripes - 1))
        )
        tile_keys = F.least("stripe", "other").alias("row"), F.greatest(
            "stripe", "other"
        ).alias("col")
        columns = (
            "bucket",
            "node",
            "component",
            "is_outsider",
            "stripe",
            "text",
            "is_spelled",
        )
        tiles = replicated_df.select(*columns, *tile_keys).groupBy(
            "bucket", "row", "col"
        )
        return stored(tiles.applyInArrow(link_tile, "node long, pivot long"), "links")

    def _link_tile(self, tile: pa.Table) -> pa.Table:
        """Merge the groups in a tile that have similar lines, returning one link per merge."""
        sort_keys = [
            ("stripe", "ascending"),
            ("is_outsider", "descending"),
            ("node", "ascending"),
        ]
        tile = tile.sort_by(sort_keys)
        texts = tile["text"].to_pylist()
        groups = tile["component"].to_numpy().copy()
        links = []
        for left, right in self._possible_pairs(tile, texts, groups):
            if groups[left] == groups[right]:
                continue
            if similar_words(
                self.min_percent, texts[left].split(), texts[right].split()
            ):
                groups[groups == groups[right]] = groups[left]
                links.append((left, right))
        endpoints = tile["node"].to_numpy()[np.array(links, np.int64).reshape(-1, 2)]
        return pa.table({"node": endpoints[:, 0], "pivot": endpoints[:, 1]})

    def _possible_pairs(
        self, tile: pa.Table, texts: list[bytes], groups: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield row pairs that pass the word and bigram filters, nearest first within each batch.

        The filters rely on each edit removing one word and at most two bigrams from the longer
        line. The caller may merge ``groups`` in place during iteration.
        """
        columns = "stripe", "row", "col", "is_outsider", "is_spelled"
        stripe, row, col, is_outsider, is_spelled = (
            tile[name].to_numpy() for name in columns
        )
        words, sizes = hash_words(texts)
        word_groups = np.repeat(groups, sizes)
        is_candidate = self._hopeful(
            _is_cross_group(words, word_groups, word_groups), sizes
        )
        left_rows = np.flatnonzero(is_candidate & is_outsider & (stripe == row))
        right_rows = np.flatnonzero(is_candidate & (stripe == col))
        if not len(left_rows):
            return
        word_bitmaps = _build_bitmaps(words, sizes)
        bigram_bitmaps = _build_bitmaps(*hash_bigrams(texts))
        max_edits = sizes * (100 - self.min_percent) // 100
        right_bitmaps = word_bitmaps.take(right_rows, axis=1)
        for start in range(0, len(left_rows), _LINES_PER_BATCH):
            left = left_rows[start : start + _LINES_PER_BATCH, None]
            right_start = np.searchsorted(right_rows, left[0, 0])
            right = right_rows[right_start:]
            distances = np.abs(sizes[left] - sizes[right]).astype(np.int32)
            for left_bits, right_bits in zip(
                word_bitmaps[:, left], right_bitmaps[:, right_start:]
            ):
                distances += np.bitwise_count(left_bits ^ right_bits)
            pair_indices = np.flatnonzero(
                distances <= np.maximum(2 * max_edits[left], 2 * max_edits[right])
            )
            pair_indices = pair_indices[
                np.argsort(distances.ravel()[pair_indices], kind="stable")
            ]
            left = left[pair_indices // len(right), 0]
            right = right[pair_indices % len(right)]
            is_eligible = (groups[left] != groups[right]) & (
                is_spelled[left] == is_spelled[right]
            )
            left, right = np.stack((left, right))[:, is_eligible & (left < right)]
            distances = np.abs(sizes[left] - sizes[right])
            for bits in bigram_bitmaps:
                distances += np.bitwise_count(bits[left] ^ bits[right])
            within_bound = distances <= 4 * np.maximum(
                max_edits[left], max_edits[right]
            )
            yield from zip(left[within_bound].tolist(), right[within_bound].tolist())

    def _hopeful(self, is_cross_group: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return a mask of the lines with enough cross-group words to reach ``min_percent``.

        Each word that occurs in no other group costs one edit.
        """
        return (
            100 * np.diff(offsets(is_cross_group)[offsets(sizes)])
            >= self.min_percent * sizes
        )


def _build_bitmaps(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one bitmap per line, stored as a column of longs, in which each hash flips one bit."""
    num_longs = len(hashes) // len(sizes) // _WORDS_PER_LONG + 1
    bits = (mix64(hashes) % (64 * num_longs)).view(np.int64)
    bitmaps = np.zeros(num_longs * len(sizes), np.int64)
    np.bitwise_xor.at(
        bitmaps, (bits >> 6) * len(sizes) + segment_ids(sizes), 1 << (bits & 63)
    )
    return bitmaps.view(np.uint64).reshape(num_longs, -1)


def _word_group_bounds(
    words: np.ndarray, min_groups: np.ndarray, max_groups: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct words, their minimum and maximum group ids, and the inverse indices."""
    order = np.argsort(words)
    run_starts, run_lengths = find_runs(words[order])
    inverse = np.empty_like(order)
    inverse[order] = segment_ids(run_lengths)
    bounds = np.minimum.reduceat(min_groups[order], run_starts), np.maximum.reduceat(
        max_groups[order], run_starts
    )
    return words[order[run_starts]], *bounds, inverse


def _is_cross_group(
    words: np.ndarray, min_groups: np.ndarray, max_groups: np.ndarray
) -> np.ndarray:
    """Return a mask of the words that occur in more than one group."""
    _, min_groups, max_groups, inverse = _word_group_bounds(
        words, min_groups, max_groups
    )
    return (min_groups != max_groups)[inverse]


def _report_words(stripe: pa.Table) -> pa.Table:
    """Return a stripe's distinct words and their group bounds, hash-partitioned by ``route``.

    The number of routes equals the number of stripes in the bucket.
    """
    words, sizes = hash_words(stripe["text"].to_pylist())
    groups = np.repeat(stripe["component"].to_numpy(), sizes)
    columns = _word_group_bounds(words.view(np.int64), groups, groups)
    routes = columns[0] % stripe["stripes"][0].as_py()
    order = np.argsort(routes)
    run_starts, run_lengths = find_runs(routes[order])
    key_columns = {
        name: pa.repeat(stripe[name][0], len(run_starts))
        for name in ("bucket", "stripe")
    }
    list_columns = {
        name: to_list_array(column[order], run_lengths)
        for name, column in zip(_REPORT_COLUMNS, columns)
    }
    return pa.table(key_columns | list_columns | {"route": routes[order[run_starts]]})


def _find_cross_group_words(reports: pa.Table) -> pa.Table:
    """Filter each report to the words that occur in more than one group of the bucket."""
    words, min_groups, max_groups = (
        pc.list_flatten(reports[name]).to_numpy() for name in _REPORT_COLUMNS
    )
    is_cross_group = _is_cross_group(words, min_groups, max_groups)
    bounds = offsets(pc.list_value_length(reports["words"]).to_numpy())
    cross_group_words = to_list_array(
        words[is_cross_group], np.diff(offsets(is_cross_group)[bounds])
    )
    return reports.select(["bucket", "stripe"]).append_column(
        "words", cross_group_words
    )
