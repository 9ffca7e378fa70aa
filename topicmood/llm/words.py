"""Words and their 64-bit fingerprints, for a slice of texts inside a task.

A word is a run of characters other than ASCII white space. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicmood.kernels.arrays import concat_ranges, find_runs

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# About how much text a task works on at a time. A longer text is a slice by itself.
SLICE_BYTES = 2**20
# What a row counts towards that besides its text, so that a slice has a bounded number of rows.
ROW_BYTES = 2**8

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, into slices with about `max_bytes` in `column`."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + ROW_BYTES
        )
        starts, _ = find_runs((np.cumsum(sizes) - sizes) // max_bytes)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts, end to end. Text i has those from `bounds[i]` to `bounds[i + 1]`."""

    strings: pa.LargeStringArray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        pieces = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        is_word = pc.binary_length(pieces.values).to_numpy() > 0
        return cls(
            pieces.values.filter(is_word),
            counts_to_bounds(is_word)[pieces.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The text that each word is in."""
        return counts_to_group_ids(self.counts)

    def raw(self) -> tuple[np.ndarray, np.ndarray]:
        """All words' UTF-8 bytes, and the bounds of each word in them."""
        data = np.frombuffer(self.strings.buffers()[2] or b"", np.uint8)
        return data, counts_to_bounds(pc.binary_length(self.strings).to_numpy())

    def fingerprints(self) -> np.ndarray:
        """A hash of each word, taken over its bytes eight at a time."""
        data, offsets = self.raw()
        lengths = np.diff(offsets)
        n_chunks = (lengths + 7) // 8
        chunk_bounds = counts_to_bounds(n_chunks)
        within = 8 * concat_ranges(np.zeros_like(n_chunks), n_chunks)
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        chunks = read_uint64_at(padded, np.repeat(offsets[:-1], n_chunks) + within)
        chunks[chunk_bounds[1:] - 1] <<= (-lengths % 8 * 8).astype(np.uint64)
        sums = np.add.reduceat(
            mix64(chunks + within.astype(np.uint64) * GOLDEN_RATIO_64),
            chunk_bounds[:-1],
        )
        return mix64(sums + lengths.astype(np.uint64))

    def joined(self, chosen: np.ndarray, counts: np.ndarray) -> pa.StringArray:
        """Strings of `counts[i]` of the `chosen` words each, with one space between words."""
        lists = pa.LargeListArray.from_arrays(
            counts_to_bounds(counts), self.strings.take(chosen)
        )
        return pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(
            pa.string()
        )


class PhraseHasher:
    """Fingerprints of any runs of consecutive words, each in constant time."""

    def __init__(self, fingerprints: np.ndarray) -> None:
        inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
        powers = np.cumprod(np.full(len(fingerprints), GOLDEN_RATIO_64))
        self._inverse_powers = np.cumprod(np.full(len(fingerprints) + 1, inverse))
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(fingerprints * powers)]
        )

    def at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        sums = self._sums[starts + lengths] - self._sums[starts]
        return mix64(sums * self._inverse_powers[starts])


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def read_uint64_at(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The little-endian integers that start at some offsets of a byte array."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[offsets]


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Where each of some consecutive groups starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Which of some consecutive groups each element is in."""
    return np.repeat(np.arange(len(counts)), counts)
