"""Serialise vectors or terms into compressed binary rows that Spark moves without decoding."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicmood.kernels.arrays import (
    make_group_table,
    factorize_cells,
    find_runs,
    to_lists,
    to_matrix,
    with_columns,
)
from topicmood.kernels.terms import (
    FeatureSets,
    TermRules,
    fit_and_vectorize,
    vectorize_by_set,
)

_TRAINING_COLUMNS = ("fold", "label", "n_features")


def to_bytes(table: pa.Table) -> pa.Array:
    """Serialise a table to a single binary value, as a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = {"compression": "zstd", "use_threads": False}
    with pa.ipc.new_stream(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(**options)
    ) as writer:
        writer.write_table(table)
    return pa.array([sink.getvalue().to_pybytes()], pa.binary())


def from_bytes(blobs: pa.ChunkedArray) -> list[pa.Table]:
    """Deserialise the tables written by `to_bytes`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return [
        pa.ipc.open_stream(blob.as_py(), options=options).read_all() for blob in blobs
    ]


def pack_terms(terms: pa.Table, key: Sequence[str], folds: int | None) -> pa.Table:
    """Serialise a subset of a group's terms into `packed`. `for_fold` 0 applies to any fold.

    With `folds`, the terms have `counts` by fold and label, and each fold gets its own row with
    the counts summed over the other folds.
    """
    payload = terms.drop_columns(list(key))
    if not folds:
        return make_group_table(terms, key, for_fold=[0], packed=to_bytes(payload))
    counts = to_matrix(terms["counts"], len(terms["counts"][0])).reshape(
        len(terms), folds, -1
    )
    total = counts.sum(axis=1)
    train_terms = (
        with_columns(payload, counts=to_lists(total - held_out))
        for held_out in counts.swapaxes(0, 1)
    )
    packed = pa.concat_arrays([*map(to_bytes, train_terms)])
    return make_group_table(terms, key, for_fold=np.arange(folds) + 1, packed=packed)


def pack_by_group(terms: pa.Table, key: Sequence[str]) -> pa.Table | None:
    """Group an arbitrary batch of terms by `key` and serialise each group into one `packed` row."""
    if not len(terms):
        return None
    encoded = (
        terms[name].combine_chunks().dictionary_encode(null_encoding="encode")
        for name in key
    )
    codes = np.array([column.indices.to_numpy() for column in encoded])
    order = np.lexsort(codes)
    starts, _ = find_runs(*codes[:, order])
    payload = terms.drop_columns(list(key))
    packed = pa.concat_arrays(
        [to_bytes(payload.take(idx)) for idx in np.split(order, starts[1:])]
    )
    return with_columns(terms.select(key).take(order[starts]), packed=packed)


def merge_packed(rows: pa.Table) -> pa.Table:
    """Merge one group's rows from `pack_by_group` into a single row."""
    if len(rows) == 1:
        return rows
    return with_columns(
        rows[:1], packed=to_bytes(pa.concat_tables(from_bytes(rows["packed"])))
    )


def on_terms(documents: pa.Table, terms: pa.Table, kernel: Callable) -> pa.Table | None:
    """Call `kernel` on a partition's documents and terms, deserialising the terms if `packed`."""
    if terms["packed"].null_count < len(terms):
        terms = pa.concat_tables(from_bytes(terms["packed"]))
    return kernel(documents, terms)


def for_each_set(
    documents: pa.Table, vocabulary: pa.Table, sets: FeatureSets, kernel: Callable
) -> pa.Table | None:
    """Vectorise a partition's documents and call `kernel` once per feature set."""
    if not len(documents):
        return None
    return pa.concat_tables(map(kernel, vectorize_by_set(documents, vocabulary, sets)))


def with_training_folds(vectors: pa.Table, has_folds: bool) -> pa.Table:
    """Return the vectors for training, assigning every row to fold 1 if there are no folds."""
    return (
        vectors
        if has_folds
        else with_columns(vectors, fold=np.ones(len(vectors), np.int32))
    )


def fit(
    documents: pa.Table,
    sets: FeatureSets,
    rules: TermRules,
    kernel: Callable,
    has_folds: bool,
) -> pa.Table:
    """Call a training `kernel` on each feature set's vectors for a single-partition topic."""
    by_set = fit_and_vectorize(documents, sets, rules)
    return pa.concat_tables(
        kernel(with_training_folds(vectors, has_folds)) for vectors in by_set
    )


def encode_cells(vectors: pa.Table) -> pa.Table:
    """Encode labelled vectors as `cells`: indices into a sorted (feature, weight) dictionary.

    Each feature has few distinct weights, so one small integer can represent the pair.
    """
    entries = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("indices", "weights")
    )
    codes, *pairs = factorize_cells(*entries)
    dictionary = pa.StructArray.from_arrays(pairs, ["feature", "weight"])
    codes = codes.astype(np.min_scalar_type(len(dictionary)))
    offsets = np.append(
        0, np.cumsum(pc.list_value_length(vectors["indices"]).to_numpy())
    )
    cells = pa.ListArray.from_arrays(
        offsets, pa.DictionaryArray.from_arrays(codes, dictionary)
    )
    return with_columns(vectors.select(_TRAINING_COLUMNS).combine_chunks(), cells=cells)


def pack(
    vectors: pa.Table,
    key: Sequence[str],
    carried: Sequence[str],
    has_folds: bool = True,
) -> pa.Table:
    """Serialise training data as `vectors` and the `carried` pass-through columns as `documents`.

    Each row also adds one to `n_entries`, so that rows without features have a non-zero size.
    """
    return make_group_table(
        vectors,
        [*key, "n_features"],
        n_vectors=[len(vectors)],
        n_entries=[len(vectors) + len(pc.list_flatten(vectors["indices"]))],
        vectors=to_bytes(encode_cells(with_training_folds(vectors, has_folds))),
        documents=to_bytes(vectors.select([*carried, "feature_set"])),
    )


def unpack(packed: pa.Table) -> pa.Table:
    """Deserialise and concatenate the labelled vectors of packed partitions."""
    return pa.concat_tables(map(_decode_cells, from_bytes(packed["vectors"])))


def on_documents(
    packed: pa.Table, models: pa.Table, kernel: Callable
) -> pa.Table | None:
    """Unpack a partition's vectors and document columns, then call `kernel` with its models."""
    if not len(packed):
        return None
    documents = pa.concat_tables(from_bytes(packed["documents"]))
    columns = dict(zip(documents.column_names, documents.columns))
    return kernel(with_columns(unpack(packed), **columns), models)


def _decode_cells(coded: pa.Table) -> pa.Table:
    (cells,) = coded["cells"].chunks
    indices, weights = (
        pa.ListArray.from_arrays(cells.offsets, values.take(cells.values.indices))
        for values in cells.values.dictionary.flatten()
    )
    return with_columns(
        coded.select(_TRAINING_COLUMNS), indices=indices, weights=weights
    )
