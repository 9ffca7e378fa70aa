"""Small helpers for Arrow tables and NumPy arrays."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def with_columns(table: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    """Return `table` with the given columns added or replaced."""
    return pa.table({**dict(zip(table.column_names, table.columns)), **columns})


def make_group_table(
    group: pa.Table, key: Sequence[str], **columns: np.ndarray | pa.Array
) -> pa.Table:
    """Build a table from `columns`, repeating the grouping key of `group` on every row."""
    n_rows = len(next(iter(columns.values())))
    return with_columns(group.select(key).take(np.zeros(n_rows, np.int64)), **columns)


def to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def entries(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse vectors in coordinate (COO) format: row indices, feature indices and weights."""
    indices = vectors["indices"].combine_chunks()
    return (
        indices.value_parent_indices().to_numpy(),
        indices.flatten().to_numpy().astype(np.int64),
        pc.list_flatten(vectors["weights"]).to_numpy(),
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + lengths[i])`."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset of each run of equal values and the run index of each element."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start), np.cumsum(is_run_start) - 1


def dense_rank(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the zero-based dense rank of each input value."""
    encoded = pa.array(values).dictionary_encode()
    distinct_values, ranks = np.unique(
        encoded.dictionary.to_numpy(), return_inverse=True
    )
    return distinct_values, ranks.take(encoded.indices.to_numpy())


def factorize_cells(
    features: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Assign cell ids to the distinct (feature, weight) pairs in sorted order.

    Return the cell id of each entry, followed by the feature and the weight of each cell.
    """
    distinct_weights, pair_keys = dense_rank(weights)
    pair_keys += features * np.int64(len(distinct_weights))
    distinct_keys, cell_ids = dense_rank(pair_keys)
    return (
        cell_ids,
        distinct_keys // len(distinct_weights),
        distinct_weights[distinct_keys % len(distinct_weights)],
    )


def first_of_each(rows: pa.Table, column: str) -> pa.Table:
    """Deduplicate by `column`, keeping first occurrences in input order. Null counts as a value."""
    encoded = rows[column].combine_chunks().dictionary_encode(null_encoding="encode")
    _, first_indices = np.unique(encoded.indices.to_numpy(), return_index=True)
    return rows.take(first_indices)
