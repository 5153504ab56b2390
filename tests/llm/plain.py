"""Naive reference implementations of the operators, used to validate the Spark jobs."""

import hashlib
import re
from collections.abc import Hashable, Iterable
from itertools import combinations, groupby


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return {node: min(group) for node, group in groups.items()}


def levenshtein(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
        prev_row = row
    return prev_row[-1]


def find_near_duplicates(docs: list[tuple]) -> dict[int, tuple]:
    shingles = {}
    for doc_id, text in docs:
        words = re.findall(r"[^\x20\x09-\x0d]+", ascii_lower(text))
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingles.items(), 2)
        if (overlap := len(left & right)) and 100 * overlap >= 75 * len(left | right)
    ]
    cluster_ids = components(shingles, edges)
    return {
        i: (len(shingles[i]), cluster_ids[i], cluster_ids[i] == i) for i in shingles
    }


def remove_duplicate_spans(
    docs: list[tuple], window: int
) -> dict[int, tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each document."""
    seen, result = set(), {}
    for doc_id, text in sorted(docs, key=lambda row: row[0]):
        data = (text or "").encode()
        dup_mask = [False] * len(data)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                dup_mask[start : start + window] = [True] * window
            seen.add(data[start : start + window])
        spans = [
            list(run)
            for is_dup, run in groupby(range(len(data)), dup_mask.__getitem__)
            if is_dup
        ]
        remaining_bytes = bytes(
            byte for byte, is_dup in zip(data, dup_mask) if not is_dup
        )
        result[doc_id] = [(span[0], span[-1] + 1) for span in spans], remaining_bytes
    return result


def contamination(docs: list[tuple], items: list[tuple]) -> dict[int, tuple]:
    """Return each document's word count, matched positions, item ids and contamination flag."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", ascii_lower(text)))

    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    result, lengths = {}, set(map(len, ngram_index))
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        result[doc_id] = (
            len(words),
            sorted(hit_positions),
            sorted(map(str, matched_ids)),
            is_contaminated,
        )
    return result
