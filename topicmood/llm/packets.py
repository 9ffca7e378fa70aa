"""Compact encoding for shuffling small integers: one row per shard, with varint-encoded columns.

One Spark row per token would be about ten times the size of the source text.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicmood.kernels.arrays import find_runs
from topicmood.llm.words import counts_to_bounds

# `aggregate_packed_counts` compacts its buffer only once it exceeds this many rows.
FOLD_ROWS = 2**21


def encode_varints(
    values: np.ndarray, bounds: np.ndarray | None = None
) -> pa.BinaryArray:
    """Varint-encode non-negative integers into one packet, or one per interval of `bounds`."""
    values = values.astype(np.int64, copy=False)
    lengths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= 1 << shift
    offsets = counts_to_bounds(lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values >= 128
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending_idx = np.flatnonzero(has_more)
        values = values[pending_idx] >> 7
        positions = positions[pending_idx] + 1
    packet_offsets = offsets[[0, -1] if bounds is None else bounds].astype(np.int32)
    buffers = [None, pa.py_buffer(packet_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(packet_offsets) - 1, buffers)


def decode_varints(packets: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode varint packets into one flat integer array."""
    data = concat_binary(packets)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    pending_idx = np.flatnonzero(data[ends - 1] >= 128)
    positions = ends[pending_idx] - 1
    while len(pending_idx):
        values[pending_idx] = values[pending_idx] << 7 | data[positions] & 127
        continuation_idx = np.flatnonzero(data[positions - 1] >= 128)
        pending_idx = pending_idx[continuation_idx]
        positions = positions[continuation_idx] - 1
    return values


def encode_rle(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Run-length encode `values` as varint (value, length) pairs, split into packets at `bounds`."""
    is_start = np.ones(len(values) + 1, bool)
    is_start[1:-1] = values[1:] != values[:-1]
    is_start[bounds] = True
    starts = np.flatnonzero(is_start)
    pairs = np.stack([values[starts[:-1]], np.diff(starts)], axis=1)
    return encode_varints(pairs.ravel(), 2 * np.searchsorted(starts, bounds))


def decode_rle(packets: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode packets produced by `encode_rle` into one flat integer array."""
    return np.repeat(*decode_varints(packets).reshape(-1, 2).T)


def packet_bounds(packets: pa.Array) -> np.ndarray:
    """Return the offsets that delimit each packet in the output of `decode_varints`."""
    byte_bounds = counts_to_bounds(pc.binary_length(packets).to_numpy())
    return np.searchsorted(np.flatnonzero(concat_binary(packets) < 128), byte_bounds)


def concat_binary(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Concatenate the values of a binary column into one byte array."""
    chunks = values.chunks if isinstance(values, pa.ChunkedArray) else [values]
    concatenated = pa.concat_arrays([pa.array([], values.type), *chunks])
    return np.frombuffer(
        concatenated.buffers()[2] or b"", np.uint8, concatenated.total_values_length
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their offsets, treating null as empty."""
    raw = texts.fill_null("").cast(pa.large_binary())
    return concat_binary(raw), counts_to_bounds(pc.binary_length(raw).to_numpy())


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap the raw bytes of `values` as a binary column with one row per interval of `bounds`."""
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def argsort_by_shard(shards: np.ndarray) -> np.ndarray:
    """Return the indices that sort elements by shard, preserving their order within each shard."""
    return np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )


def scatter(
    shards: np.ndarray, **columns: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Partition `columns` into one row per non-empty `shard`, with a varint packet per column."""
    order = argsort_by_shard(shards)
    starts = np.flatnonzero(np.diff(shards[order], prepend=-1))
    bounds = np.append(starts, len(shards))
    packets = {
        name: encode_varints(values[order], bounds) for name, values in columns.items()
    }
    return {"shard": shards[order[starts]], **packets}


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return non-negative `keys` in ascending order, along with their original indices.

    When a key and its index fit in one integer, sorting the packed values is several times faster
    than `argsort`.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & (1 << index_bits) - 1


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the inverse indices that reconstruct `keys`."""
    sorted_keys, order = sort_with_indices(keys)
    starts, run_ids = find_runs(sorted_keys)
    inverse = np.empty_like(run_ids)
    inverse[order] = run_ids
    return sorted_keys[starts], inverse


def sum_by_key(keys: Sequence[np.ndarray], counts: np.ndarray) -> list[np.ndarray]:
    """Group by the `keys` columns; return the sorted key columns followed by the summed counts."""
    composite_key = keys[0]
    for column in keys[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(composite_key.max(initial=0)) + 1) * radix * len(counts) >= 2**61:
            composite_key = distinct(composite_key)[1]
        composite_key = composite_key * radix + column
    sorted_keys, order = sort_with_indices(composite_key)
    starts, _ = find_runs(sorted_keys)
    first_idx = order[starts]
    return [
        *(column[first_idx] for column in keys),
        np.add.reduceat(counts[order], starts),
    ]


def aggregate_packed_counts(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> list[np.ndarray]:
    """Sum `counts` by key over a stream of packets, in memory proportional to the distinct keys."""

    def merge_parts(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
        *columns, counts = map(np.concatenate, zip(*parts))
        parts.clear()
        return sum_by_key(columns, counts)

    buffer = [[np.zeros(0, np.int64)] * (len(keys) + 1)]
    for batch in batches:
        buffer.append([decode_varints(batch[name]) for name in (*keys, "counts")])
        if sum(len(part[0]) for part in buffer) > max(FOLD_ROWS, 2 * len(buffer[0][0])):
            buffer = [merge_parts(buffer)]
    return merge_parts(buffer)
