"""Edit distance and similarity threshold checks for sequences of any length."""

from collections.abc import Sequence
from operator import ne

_ANCHOR_LENGTH = 3
_SHORT_SEQUENCE_LENGTH = 64


def similar_words(min_percent: int, *forms: Sequence) -> bool:
    """Return whether edit similarity (1 - edits / longer length) is at least ``min_percent``."""
    shorter, longer = sorted(forms, key=len)
    limit = len(longer) * (100 - min_percent) // 100
    num_missing = len(longer) - sum(map(set(shorter).__contains__, longer))
    return num_missing <= limit and is_within_edit_distance(shorter, longer, limit)


def is_within_edit_distance(left: Sequence, right: Sequence, limit: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``limit``."""
    length_diff = abs(len(left) - len(right))
    if length_diff > limit:
        return False
    if length_diff + sum(map(ne, left, right)) <= limit:
        return True
    return (
        _edit_distance_upper_bound(left, right) <= limit
        or edit_distance(left, right) <= limit
    )


def edit_distance(left: Sequence, right: Sequence) -> int:
    """Compute Levenshtein distance with Myers' bit-vector algorithm, one integer per column."""
    match_masks = {}
    for position, item in enumerate(left):
        match_masks[item] = match_masks.get(item, 0) | 1 << position
    column_mask = (1 << len(left)) - 1
    vert_pos, vert_neg = column_mask, 0
    for item in right:
        matches = match_masks.get(item, 0)
        diag_zero = ((matches & vert_pos) + vert_pos) ^ vert_pos | matches | vert_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & column_mask
        vert_neg = horiz_pos & diag_zero & column_mask
    return len(right) + vert_pos.bit_count() - vert_neg.bit_count()


def _edit_distance_upper_bound(left: Sequence, right: Sequence) -> int:
    """Bound the edit distance by recursively splitting both sequences at a shared anchor."""
    if left == right:
        return 0
    if len(left) <= _SHORT_SEQUENCE_LENGTH:
        return edit_distance(left, right)
    left_mid = len(left) // 2
    right_mid = len(right) // 2
    anchor = left[left_mid : left_mid + _ANCHOR_LENGTH]
    candidates = (
        right_mid + sign * distance for distance in range(right_mid) for sign in (1, -1)
    )
    split = next(
        (i for i in candidates if right[i : i + _ANCHOR_LENGTH] == anchor), right_mid
    )
    prefix_cost = _edit_distance_upper_bound(left[:left_mid], right[:split])
    return prefix_cost + _edit_distance_upper_bound(left[left_mid:], right[split:])
