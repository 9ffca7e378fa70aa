"""Compressed integer sequences that support vectorized lookups without decompression.

Each sequence is stored as a few flat arrays, which may be backed by a memory-mapped file.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from topicmood.llm.words import counts_to_bounds

# The positions of the set bits in each byte value, least significant first.
_BYTE_SELECT_TABLE = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
)
# XOR masks applied to each word to select either one bits or zero bits.
_ONES, _ZEROS = np.uint64(0), ~np.uint64(0)


@dataclass(frozen=True)
class PackedIntegers:
    """Integers bit-packed to the width of their range. `header` holds the minimum and bit width."""

    header: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> PackedIntegers:
        min_value = int(values.min()) if len(values) else 0
        offsets = (values - min_value).astype("<u8")
        width = int(offsets.max(initial=0)).bit_length()
        bits = np.unpackbits(
            offsets.view(np.uint8).reshape(-1, 8), 1, width, bitorder="little"
        )
        packed = np.packbits(bits, bitorder="little")
        return cls(
            np.array([min_value, width]),
            np.pad(packed, (0, 16 - len(packed) % 8)).view("<u8"),
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        min_value, width = self.header.tolist()
        bit_offsets = indices * width
        word_indices = bit_offsets >> 6
        shift = (bit_offsets & 63).astype(np.uint64)
        aligned = (
            self.bits.take(word_indices) >> shift
            | self.bits[1:].take(word_indices) << np.uint64(64) - shift
        )
        return (aligned.view(np.int64) & (1 << width) - 1) + min_value


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence encoded in about log2(mean gap) + 3 bits per value.

    The `low_width` low bits of each value are stored verbatim. The high bits are unary-coded: value
    i sets bit `i + high part`. `ones_before` and `zeros_before` are rank indexes, counting the ones
    and zeros before each 64-bit word of `high`. A search reads only the words it needs and copies
    no arrays.
    """

    low_width: np.ndarray
    low: PackedIntegers
    high: np.ndarray
    ones_before: np.ndarray
    zeros_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode one or more non-negative values."""
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        bit_positions = (values >> width) + np.arange(len(values))
        unary = np.zeros((int(bit_positions[-1]) + 66) // 64 * 64, bool)
        unary[bit_positions] = True
        high = np.packbits(unary, bitorder="little").view("<u8")
        rank_indexes = (
            counts_to_bounds(np.bitwise_count(high ^ xor_mask))
            for xor_mask in (_ONES, _ZEROS)
        )
        downcast_indexes = (
            ranks.astype(np.min_scalar_type(ranks[-1])) for ranks in rank_indexes
        )
        return cls(
            np.array([width]),
            PackedIntegers.of(values & (1 << width) - 1),
            high,
            *downcast_indexes,
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._values(
            indices, _select(self.high, _ONES, self.ones_before, indices)
        )

    def with_next(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values at `indices` and `indices + 1`, for little more than one lookup's cost."""
        bit_positions = _select(self.high, _ONES, self.ones_before, indices)
        next_bit_positions = _select_from(
            bit_positions + 1, self.high, _ONES, self.ones_before, indices + 1
        )
        return self._values(indices, bit_positions), self._values(
            indices + 1, next_bit_positions
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        width = int(self.low_width[0])
        select_args = (self.high, _ZEROS, self.zeros_before)
        n_zeros = int(self.zeros_before[-1])
        # The h-th zero terminates the bucket of values with high part h. The last bucket is empty.
        high = np.minimum(targets >> width, n_zeros - 1)
        low = targets & (1 << width) - 1
        bucket_start_bit = (_select(*select_args, np.maximum(high - 1, 0)) + 1) * (
            high > 0
        )
        lower = bucket_start_bit - high
        bucket_end = _select_from(bucket_start_bit, *select_args, high) - high

        upper = bucket_end.copy()
        active = np.flatnonzero(lower < upper)
        while len(active):
            left, right = lower[active], upper[active]
            middle = (left + right) >> 1
            is_less = self.low[middle] < low[active]
            left = np.where(is_less, middle + 1, left)
            right = np.where(is_less, right, middle)
            lower[active], upper[active] = left, right
            active = active[left < right]
        return lower, (lower < bucket_end) & (self.low[lower] == low)

    def _values(self, indices: np.ndarray, bit_positions: np.ndarray) -> np.ndarray:
        return bit_positions - indices << self.low_width[0] | self.low[indices]


def _select_from(
    starts: np.ndarray,
    words: np.ndarray,
    xor_mask: np.uint64,
    rank_index: np.ndarray,
    ranks: np.ndarray,
) -> np.ndarray:
    """Faster `_select` for the first matching bit at or after `starts`, usually in the same word."""
    remaining_bits = (words[starts >> 6] ^ xor_mask) >> (starts & 63).astype(np.uint64)
    positions = starts + np.bitwise_count(
        ~remaining_bits & remaining_bits - np.uint64(1)
    )
    misses = np.flatnonzero(remaining_bits == 0)
    positions[misses] = _select(words, xor_mask, rank_index, ranks[misses])
    return positions


def _select(
    words: np.ndarray, xor_mask: np.uint64, rank_index: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return each rank's bit position: find its word, bisect to a byte, then use a lookup table."""
    word_indices = (
        np.searchsorted(rank_index, ranks.astype(rank_index.dtype), side="right") - 1
    )
    word = words[word_indices] ^ xor_mask
    rank = (ranks - rank_index[word_indices]).astype(np.uint8)
    bit_offset = np.zeros(len(ranks), np.uint8)
    for half_width in (32, 16, 8):
        lower_popcount = np.bitwise_count(word & np.uint64((1 << half_width) - 1))
        in_upper_half = (rank >= lower_popcount).view(np.uint8)
        rank -= lower_popcount * in_upper_half
        word >>= in_upper_half * np.uint8(half_width)
        bit_offset += in_upper_half * np.uint8(half_width)
    return (
        64 * word_indices
        + bit_offset
        + _BYTE_SELECT_TABLE.ravel()[(word.view(np.int64) & 255) * 8 + rank]
    )
