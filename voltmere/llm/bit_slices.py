"""A bit-sliced index over one block of integer vectors.

A slice is a bitmap that holds one bit of one attribute for all rows, so one machine word adds or
compares 64 rows at a time (Rinfret, O'Neil and O'Neil, "Bit-sliced index arithmetic", 2001).
"""

import numpy as np


def build_bit_slices(values: np.ndarray) -> np.ndarray:
    """Build bitmaps indexed by attribute and bit from a matrix of unsigned integer row vectors."""
    depth = max(1, int(values.max(initial=0)).bit_length())
    return np.stack(
        [_pack_bitmaps(values.T >> bit & 1) for bit in range(depth)], axis=1
    )


class BitSlicedIndex:
    """An index over rows ordered by ``ids``. ``slices`` encodes each attribute value minus ``low``."""

    def __init__(self, ids: np.ndarray, low: int, slices: np.ndarray) -> None:
        self.ids, self.low = ids, low
        self.attributes, self.depth, num_words = slices.shape
        # A negative weight adds the complement of its attribute, so all sums stay unsigned.
        self.bitmaps = np.concatenate((slices, ~slices)).reshape(-1, num_words)

    def top(
        self, weights: np.ndarray, k: int, excluded_id: int
    ) -> list[tuple[int, int]]:
        """Return the top ``k`` (id, inner product) pairs for ``weights``; ties go to smaller ids."""
        weights = weights[: self.attributes]
        sum_slices = self._weighted_sum(weights)
        rows = _select_top_k_rows(sum_slices, _pack_bitmaps(self.ids != excluded_id), k)
        bits = sum_slices[:, rows // 64] >> (rows % 64).astype(np.uint64) & 1
        negative_weight_sum = int(weights[weights < 0].sum())
        score_offset = self.low * int(weights.sum()) + negative_weight_sum * (
            (1 << self.depth) - 1
        )
        return [
            (
                row_id,
                score_offset
                + sum(bit << position for position, bit in enumerate(row_bits)),
            )
            for row_id, row_bits in zip(self.ids[rows].tolist(), bits.T.tolist())
        ]

    def _weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        """Compute each row's weighted sum by shift-and-add. Return slices, least significant first."""
        attributes, shifts = np.nonzero(np.abs(weights)[:, None] >> np.arange(32) & 1)
        operand_indices = attributes + self.attributes * (weights[attributes] < 0)
        bitmap_indices = operand_indices[:, None] * self.depth + np.arange(self.depth)
        bit_positions = shifts[:, None] + np.arange(self.depth)
        sum_slices = []
        carries = []
        max_position = bit_positions.max(initial=0)
        while len(sum_slices) <= max_position or carries:
            addends = np.concatenate(
                [
                    self.bitmaps[bitmap_indices[bit_positions == len(sum_slices)]],
                    *carries,
                ]
            )
            sum_slice, carries = _carry_save_add(addends)
            sum_slices.append(sum_slice)
        return np.array(sum_slices)


def _carry_save_add(addends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add the bitmaps at one bit position with carry-save adders. Return the sum slice and carries."""
    carries = []
    while num_adders := len(addends) // 3:
        a = addends[:num_adders]
        b = addends[num_adders : 2 * num_adders]
        c = addends[-num_adders:]
        partial_sum = a ^ b
        carries.append(a & b | partial_sum & c)
        c ^= partial_sum
        addends = addends[2 * num_adders :]
    if len(addends) == 2:
        carries.append(addends[:1] & addends[1:])
    return np.bitwise_xor.reduce(addends), carries


def _select_top_k_rows(
    sum_slices: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Select the top ``k`` rows, accepting or pruning candidates from the most significant slice down.

    The remaining candidates are tied at the cutoff and fill the rest of the result in row order.
    """
    selected = np.zeros_like(candidates)
    for bitmap in sum_slices[::-1]:
        with_bit_set = candidates & bitmap
        if np.bitwise_count(selected | with_bit_set).sum() > k:
            candidates = with_bit_set
        else:
            selected = selected | with_bit_set
            candidates = candidates & ~bitmap
    return np.concatenate((_rows(selected), _rows(candidates)))[:k]


def _pack_bitmaps(bits: np.ndarray) -> np.ndarray:
    padded = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), bool)
    padded[..., : bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
    )
