"""Co-locate identical byte windows in groups of bounded size.

A window's anchor is its minimizer: the ``gram``-byte substring with the smallest hash. Identical
windows have the same anchor, and adjacent windows usually do too, so one compact record represents
a run of windows. Windows with a unique anchor can't be duplicates. The rest get a grouping key,
``home``, from their anchor's first occurrence, so a copied passage stays intact with its original.

An anchor with more than ``crowd`` occurrences is salted across several groups and its pieces are
flagged ``crowded``. Hashes only determine routing, so collisions affect runtime but not results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmere.llm.arrays import (
    change_mask,
    lookup_sorted,
    mix64,
    offsets,
    next_power_of_two,
    ranges,
    find_runs,
)
from voltmere.llm.frames import iter_text_blocks
from voltmere.llm.words import sliding_uint64_view

# Maximum windows per source and per segment. A piece never crosses a segment boundary.
SOURCE_WINDOWS = 1 << 15
SEGMENT_SIZE = 1 << 10

_BLOCK_BYTES = 1 << 15
_POSITION_BITS = 24
_RECORDS_PER_BUCKET = 400_000
_MAX_HOT_ANCHORS = 1 << 20
_RECORD_FIELDS = [
    ("source", "<i8"),
    ("start", "<u2"),
    ("windows", "<u2"),
    ("crowded", "?"),
]
_ANCHOR_RECORD_DTYPE = np.dtype([("key", "<u4"), *_RECORD_FIELDS])
_ROUTED_RECORD_DTYPE = np.dtype([("key", "<i8"), *_RECORD_FIELDS])
_PACKED_SCHEMA = "bucket long, records binary"
_PIECES_SCHEMA = "home long, source long, start long, windows long, crowded boolean"


@dataclass(frozen=True)
class WindowRouter:
    """Routes windows of ``window`` bytes to groups. ``seed`` varies how hot anchors are split."""

    window: int
    gram: int
    seed: int
    crowd: int

    def pieces(self, sources_df: DataFrame, total_bytes: int) -> DataFrame:
        """Return runs of candidate duplicate windows: home, source, start, windows and crowded.

        ``sources_df`` has a unique ``source`` and ``data`` with one to ``SOURCE_WINDOWS`` windows.
        Records are packed into binary for the shuffle, and the bucket count scales with input size.
        """
        expected_records = total_bytes * 2 / (self.window - self.gram + 2)
        num_buckets = math.ceil(expected_records / _RECORDS_PER_BUCKET)
        hot_anchors_bc = sources_df.sparkSession.sparkContext.broadcast(
            self._hot_anchors(sources_df)
        )

        def bucket_by_anchor(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                anchors, records = self._records(batch)
                hot_anchors, salt_counts = hot_anchors_bc.value
                hot_rows, positions = lookup_sorted(hot_anchors, anchors)
                anchors[hot_rows] = mix64(
                    anchors[hot_rows]
                    + _hash_segments(records[hot_rows]) % salt_counts[positions]
                )
                records["crowded"][hot_rows] = True
                records["key"] = anchors >> 32
                yield _pack_records(records, anchors % num_buckets)

        def bucket_by_source(packs: pa.Table) -> pa.Table:
            routed = self._with_homes(_unpack_records(packs, _ANCHOR_RECORD_DTYPE))
            return pa.table(
                _pack_records(
                    routed, mix64(routed["source"].astype(np.uint64)) % num_buckets
                )
            )

        anchored_df = sources_df.select("source", "data").mapInArrow(
            bucket_by_anchor, _PACKED_SCHEMA
        )
        routed_df = anchored_df.groupBy("bucket").applyInArrow(
            bucket_by_source, _PACKED_SCHEMA
        )
        return routed_df.groupBy("bucket").applyInArrow(
            _merge_adjacent_records, _PIECES_SCHEMA
        )

    def _hot_anchors(self, sources_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted anchors that would cause bucket skew, and the salt count for each.

        Hot anchors are detected by sampling. Any that the sample misses are split after the shuffle.
        """

        def extract_anchors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {"anchor": self._records(batch)[0].view(np.int64)}
                )

        is_sampled = (
            F.pmod(F.xxhash64("source", F.lit(self.seed)), F.lit(2 * self.crowd)) == 0
        )
        sample_df = sources_df.filter(is_sampled).select("source", "data")
        counts_df = (
            sample_df.mapInArrow(extract_anchors, "anchor long")
            .groupBy("anchor")
            .count()
        )
        hot_counts = (
            counts_df.filter("count >= 32")
            .orderBy(F.desc("count"))
            .limit(_MAX_HOT_ANCHORS)
            .toArrow()
        )
        anchors = hot_counts["anchor"].to_numpy().view(np.uint64)
        order = np.argsort(anchors)
        return anchors[order], next_power_of_two(hot_counts["count"].to_numpy()[order])

    def _records(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor and record for each run of windows in a batch of sources."""
        source_ids = batch["source"].to_numpy()
        anchors = []
        records = []
        for texts in iter_text_blocks(batch["data"], _BLOCK_BYTES):
            text_ids, starts, lengths, hashes = self._runs(texts)
            # Periodic text repeats the same anchor consecutively, so one record can cover the repeats.
            run_starts, repeat_counts = find_runs(
                hashes, text_ids, starts // SEGMENT_SIZE
            )
            block_records = np.zeros(len(run_starts), _ANCHOR_RECORD_DTYPE)
            block_records["source"], block_records["start"] = (
                source_ids[text_ids[run_starts]],
                starts[run_starts],
            )
            block_records["windows"], block_records["crowded"] = (
                np.add.reduceat(lengths, run_starts),
                repeat_counts > 1,
            )
            anchors.append(mix64(hashes[run_starts] + np.uint64(self.seed)))
            records.append(block_records.tobytes())
            source_ids = source_ids[len(texts) :]
        return np.concatenate(anchors), np.frombuffer(
            bytearray().join(records), _ANCHOR_RECORD_DTYPE
        )

    def _runs(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Return the text index, start, length and anchor of each run of windows sharing an anchor."""
        bounds = offsets([len(text) for text in texts])
        hashes = _hash_ngrams(b"".join(texts), self.gram)
        minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        for step in _doubling_steps(1, self.window - self.gram + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        window_counts = np.diff(bounds) - self.window + 1
        segment_counts = -(-window_counts // SEGMENT_SIZE)
        splits = np.append(change_mask(minimizers), True)
        splits[
            np.repeat(bounds[:-1], segment_counts)
            + SEGMENT_SIZE * ranges(0, segment_counts)
        ] = True
        splits[bounds[:-1] + window_counts] = True
        splits = np.flatnonzero(splits)
        text_ids = np.searchsorted(bounds, splits[:-1], side="right") - 1
        starts = splits[:-1] - bounds[text_ids]
        in_bounds = starts < window_counts[text_ids]
        anchors = hashes[
            minimizers[splits[:-1][in_bounds]] & ((1 << _POSITION_BITS) - 1)
        ]
        return (
            text_ids[in_bounds],
            starts[in_bounds],
            np.diff(splits)[in_bounds],
            anchors,
        )

    def _with_homes(self, records: np.ndarray) -> np.ndarray:
        """Filter a bucket to candidate duplicates and rekey them from anchor to ``home``."""
        order = np.argsort(records["key"])
        counts = find_runs(records["key"][order])[1]
        records = records.take(
            order[np.repeat(counts > 1, counts) | records["crowded"][order]]
        )
        records = records.take(
            np.lexsort((records["start"], records["source"], records["key"]))
        )
        run_starts, counts = find_runs(records["key"])
        # Round up so that adjacent anchors tend to be salted the same way.
        salt_counts = next_power_of_two(-(-counts // self.crowd))
        is_crowded = np.logical_or.reduceat(records["crowded"], run_starts) | (
            salt_counts > 1
        )
        segment_hashes = _hash_segments(records)
        home_keys = mix64(
            np.repeat(segment_hashes[run_starts], counts)
            + segment_hashes % np.repeat(salt_counts, counts)
        )
        routed = records.astype(_ROUTED_RECORD_DTYPE)
        routed["key"], routed["crowded"] = home_keys.view(np.int64), np.repeat(
            is_crowded, counts
        )
        return routed


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the offsets at which to combine windows to grow ``width`` to ``target_width``."""
    while width < target_width:
        step = min(width, target_width - width)
        yield step
        width += step


def _hash_ngrams(data: bytes, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` bytes in ``data``."""
    width = min(ngram_size, 8)
    hashes = mix64(sliding_uint64_view(data + bytes(8 - width)) << 8 * (8 - width))
    for level, step in enumerate(_doubling_steps(width, ngram_size), start=1):
        hashes = (
            hashes[:-step] * (mix64(np.array([level], np.uint64)) | 1) ^ hashes[step:]
        )
    return hashes


def _hash_segments(records: np.ndarray) -> np.ndarray:
    """Hash each record's source and segment index."""
    return mix64(
        mix64(records["source"].astype(np.uint64)) + records["start"] // SEGMENT_SIZE
    )


def _pack_records(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    keys = np.sort(bucket_ids.view(np.int64) << 32 | np.arange(len(records)))
    sorted_records = records.take(keys & 0xFFFFFFFF)
    run_starts, counts = find_runs(keys >> 32)
    payloads = [
        sorted_records[start : start + count].tobytes()
        for start, count in zip(run_starts, counts)
    ]
    return pa.record_batch(
        {"bucket": keys[run_starts] >> 32, "records": pa.array(payloads, pa.binary())}
    )


def _unpack_records(packs: pa.Table, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(packs["records"].to_pylist()), dtype)


def _merge_adjacent_records(packs: pa.Table) -> pa.Table:
    """Merge contiguous records with the same segment, ``home`` and ``crowded`` flag into pieces."""
    records = _unpack_records(packs, _ROUTED_RECORD_DTYPE)
    records = records.take(np.lexsort((records["start"], records["source"])))
    starts = records["start"].astype(np.int64)
    window_counts = records["windows"].astype(np.int64)
    gaps = starts - offsets(window_counts)[:-1]
    run_starts, _ = find_runs(
        records["key"],
        records["source"],
        records["crowded"],
        starts // SEGMENT_SIZE,
        gaps,
    )
    return pa.table(
        {
            "home": records["key"][run_starts],
            "source": records["source"][run_starts],
            "start": starts[run_starts],
            "windows": np.add.reduceat(window_counts, run_starts),
            "crowded": records["crowded"][run_starts],
        }
    )
