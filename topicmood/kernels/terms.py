"""Per-partition kernels that count a topic's tokens and look them up in its vocabulary.

A join would shuffle every token twice. Instead, the documents and the size-capped vocabulary are
processed in the same task, so tokens are never exploded into rows. A topic that fits in a single
partition can also fit its vocabulary locally.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicmood.kernels.arrays import (
    make_group_table,
    concat_ranges,
    find_runs,
    to_lists,
    to_matrix,
    with_columns,
)
from topicmood.kernels.draws import hash_with_seeds

# A term table has one row in this block, for a synthetic token that occurs once in every document.
# Its counts are therefore document counts.
DOCUMENT_BLOCK = "document"

FeatureSets = Mapping[str, Sequence[str]]

# Number of documents vectorized per batch.
_BATCH_ROWS = 2**10


class TermRules(NamedTuple):
    """The `operators.features.FeatureConfig` settings for selecting and weighting terms."""

    stop_words: Sequence[str]
    min_df: int
    max_terms: int
    use_idf: bool


class _TermOccurrences(NamedTuple):
    """The `row` and `term` index of each term occurrence in a block, and the `idf` of each term."""

    row: np.ndarray
    term: np.ndarray
    idf: np.ndarray


def count_terms(
    documents: pa.Table,
    key: Sequence[str],
    blocks: Sequence[str],
    stop_words: Sequence[str],
    min_df: int,
    n_cells: int,
) -> pa.Table:
    """Compute `df`, `total` and per-`cell` `counts` for each block's terms that meet `min_df`."""
    n_rows, tables = len(documents), []
    for block in [*blocks, DOCUMENT_BLOCK]:
        if block == DOCUMENT_BLOCK:
            row = np.arange(n_rows)
            term = np.zeros(n_rows, np.int64)
            terms = pa.array([""])
        else:
            row, term, terms = _encode_terms(documents[block], stop_words)
        df = _document_frequencies(row, term, n_rows)
        keep_mask = (df >= min_df) | (block == DOCUMENT_BLOCK)
        columns = {
            "block": pa.repeat(block, keep_mask.sum()),
            "term": terms.filter(keep_mask).cast(pa.string()),
            "df": df[keep_mask],
            "total": np.bincount(term)[keep_mask],
        }
        if n_cells:
            row, term = _reindex_terms(row, term, np.flatnonzero(keep_mask))
            cell = documents["cell"].to_numpy()[row]
            columns["counts"] = to_lists(
                _count_by_cell(term, cell, keep_mask.sum(), n_cells)
            )
        tables.append(make_group_table(documents, key, **columns))
    return pa.concat_tables(tables)


def count_by_bucket(
    documents: pa.Table, key: Sequence[str], count: Callable
) -> pa.Table:
    """Collect a partition's `count_terms` output into lists, one row per block and hash bucket."""
    term_counts = count(documents).drop_columns(list(key))
    tables = []
    for block in term_counts["block"].unique().to_pylist():
        block_counts = _filter_by_block(term_counts, block).drop_columns("block")
        bucket = (
            _hash_terms(block_counts["term"].combine_chunks())
            % documents["n_buckets"][0].as_py()
        )
        order = np.argsort(bucket)
        starts, _ = find_runs(bucket[order])
        list_columns = {
            name: pa.ListArray.from_arrays(
                np.append(starts, len(order)), values.combine_chunks()
            )
            for name, values in zip(
                block_counts.column_names, block_counts.take(order).columns
            )
        }
        key_columns = {
            "block": pa.repeat(block, len(starts)),
            "bucket": bucket[order[starts]],
        }
        tables.append(make_group_table(documents, key, **key_columns, **list_columns))
    return pa.concat_tables(tables)


def add_bucket(
    pieces: pa.Table, key: Sequence[str], min_df: int, folds: Sequence[int]
) -> pa.Table:
    """Merge a topic's partial `count_by_bucket` results for one block and bucket into term counts."""
    terms = pieces["term"].combine_chunks()
    encoded = terms.flatten().dictionary_encode()
    term = encoded.indices.to_numpy()
    sums = {
        name: np.bincount(term, pc.list_flatten(pieces[name]).to_numpy()).astype(
            np.int64
        )
        for name in ("df", "total")
    }
    keep_mask = (sums["df"] >= min_df) | (pieces["block"][0].as_py() == DOCUMENT_BLOCK)
    columns = {name: values[keep_mask] for name, values in sums.items()}
    if "counts" in pieces.column_names:
        count_lists = pc.list_flatten(pieces["counts"])
        counts = to_matrix(count_lists, len(count_lists[0]))
        fold = (
            pieces["part_fold"].to_numpy()[terms.value_parent_indices().to_numpy()]
            - folds[0]
        )
        is_valid = keep_mask[term] & (fold >= 0) & (fold < len(folds))
        flat_index = ((np.cumsum(keep_mask) - 1)[term] * len(folds) + fold)[is_valid]
        by_label = [
            np.bincount(flat_index, col, keep_mask.sum() * len(folds))
            for col in counts[is_valid].T
        ]
        by_cell = np.column_stack(by_label).reshape(-1, len(folds) * len(by_label))
        columns["counts"] = to_lists(by_cell.astype(np.int64))
    return make_group_table(
        pieces, [*key, "block"], term=encoded.dictionary.filter(keep_mask), **columns
    )


def weigh_terms(
    documents: pa.Table,
    vocabulary: pa.Table,
    blocks: Sequence[str],
    carried: Sequence[str],
) -> pa.Table | None:
    """Return `tf`, `weight` and the `carried` columns per document, block and matched term."""
    if not len(documents):
        return None
    tables = []
    for block in blocks:
        terms = _filter_by_block(vocabulary, block)
        row, term = _match_terms(documents[block], terms)
        flat_index, tf = np.unique(row * len(terms) + term, return_counts=True)
        row, term = np.divmod(flat_index, max(len(terms), 1))
        term_columns = {name: terms[name].take(term) for name in ("block", "term")}
        rows = documents.select(carried).take(row)
        weight = tf * terms["idf"].to_numpy()[term]
        tables.append(with_columns(rows, **term_columns, tf=tf, weight=weight))
    return pa.concat_tables(tables)


def vectorize(
    documents: pa.Table, vocabulary: pa.Table, sets: FeatureSets
) -> pa.Table | None:
    """Return one sparse TF-IDF vector per document and feature set."""
    return (
        pa.concat_tables(vectorize_by_set(documents, vocabulary, sets))
        if len(documents)
        else None
    )


def vectorize_whole(
    documents: pa.Table, sets: FeatureSets, rules: TermRules
) -> pa.Table:
    """Fit a vocabulary on a single-partition topic and vectorize its documents."""
    return pa.concat_tables(fit_and_vectorize(documents, sets, rules))


def vectorize_by_set(
    documents: pa.Table, vocabulary: pa.Table, sets: FeatureSets
) -> Iterator[pa.Table]:
    """Lazily build one table of document vectors per feature set."""
    vocabulary = vocabulary.sort_by("term_index")
    terms = {
        block: _filter_by_block(vocabulary, block) for block in _get_block_names(sets)
    }
    occurrences = {
        block: _TermOccurrences(
            *_match_terms(documents[block], vocab), vocab["idf"].to_numpy()
        )
        for block, vocab in terms.items()
    }
    return _vectors(documents, occurrences, sets)


def fit_and_vectorize(
    documents: pa.Table, sets: FeatureSets, rules: TermRules
) -> Iterator[pa.Table]:
    """Like `vectorize_by_set`, but fit the vocabulary locally on a single-partition topic."""
    occurrences = {
        block: _fit_local_vocabulary(documents[block], rules)
        for block in _get_block_names(sets)
    }
    return _vectors(documents, occurrences, sets)


def _vectors(
    documents: pa.Table, found: Mapping[str, _TermOccurrences], sets: FeatureSets
) -> Iterator[pa.Table]:
    n_rows = len(documents)
    for name, blocks in sets.items():
        occurrences = [found[block] for block in blocks]
        yield with_columns(
            documents,
            feature_set=pa.repeat(name, n_rows),
            **_build_vector_columns(occurrences, n_rows),
        )


def _build_vector_columns(
    blocks: Sequence[_TermOccurrences], n_rows: int
) -> dict[str, np.ndarray | pa.Array]:
    """Build the sparse vector columns, concatenating the blocks' terms into one feature space."""
    idf = np.concatenate([block.idf for block in blocks])
    block_offsets = np.cumsum([0, *[len(block.idf) for block in blocks]])
    n_tokens = sum(len(block.row) for block in blocks)
    offsets = np.zeros(n_rows + 1, np.int64)
    indices = np.empty(n_tokens, np.int32)
    weights = np.empty(n_tokens)
    for start in range(0, n_rows, _BATCH_ROWS):
        end = min(start + _BATCH_ROWS, n_rows)
        flat_indices = []
        for block, block_offset in zip(blocks, block_offsets):
            batch = slice(*block.row.searchsorted([start, end]))
            flat_indices.append(
                block.row[batch] * len(idf) + block.term[batch] + block_offset
            )
        flat_index, tf = np.unique(np.concatenate(flat_indices), return_counts=True)
        row, index = np.divmod(flat_index, max(len(idf), 1))
        offsets[start : end + 1] = offsets[start] + row.searchsorted(
            np.arange(start, end + 1)
        )
        out_slice = slice(offsets[start], offsets[end])
        indices[out_slice], weights[out_slice] = index, tf * idf[index]
    return {
        "n_features": np.full(n_rows, len(idf)),
        "indices": pa.ListArray.from_arrays(offsets, indices[: offsets[-1]]),
        "weights": pa.ListArray.from_arrays(offsets, weights[: offsets[-1]]),
    }


def naive_bayes_scores(
    documents: pa.Table,
    model: pa.Table,
    sets: FeatureSets,
    n_labels: int,
    smoothings: Sequence[float],
    use_idf: bool,
) -> pa.Table | None:
    """Compute each label's log score per document, feature set and smoothing value.

    The model's `counts` column holds term counts per label, or per fold and label, in which case
    documents are scored out of fold. Labels absent from the training data score negative infinity.
    Scores are null if the model is empty.
    """
    if not len(documents):
        return None
    if not len(model):
        return _score_documents(documents, sets, smoothings, lambda _: {})
    (doc_stats,) = _filter_by_block(model, DOCUMENT_BLOCK).to_pylist()
    n_class = np.reshape(doc_stats["counts"], (-1, n_labels))
    occurrences = {}
    counts = {}
    for block in _get_block_names(sets):
        terms = _filter_by_block(model, block)
        idf = _idf(terms["df"].to_numpy(), doc_stats["df"], use_idf)
        occurrences[block] = _TermOccurrences(
            *_match_terms(documents[block], terms), idf
        )
        counts[block] = to_matrix(terms["counts"], n_class.size)
    score_fn = partial(_compute_scores, documents, occurrences, counts, n_class, sets)
    return _score_documents(documents, sets, smoothings, score_fn)


def cross_validate_naive_bayes(
    documents: pa.Table,
    sets: FeatureSets,
    rules: TermRules,
    n_labels: int,
    folds: int | None,
    smoothing: float,
) -> pa.Table:
    """Fit naive Bayes on a single-partition topic and score it as `naive_bayes_scores` does."""
    cell = documents["label"].to_numpy()
    n_cells = n_labels * (folds or 1)
    if folds:
        cell = (documents["fold"].to_numpy() - 1) * n_labels + cell
    n_class = _count_by_cell(np.zeros(len(cell), int), cell, 1, n_cells).reshape(
        -1, n_labels
    )
    occurrences, counts = {}, {}
    for block in _get_block_names(sets):
        row, term, idf = occurrences[block] = _fit_local_vocabulary(
            documents[block], rules
        )
        counts[block] = _count_by_cell(term, cell[row], len(idf), n_cells)
    score_fn = partial(_compute_scores, documents, occurrences, counts, n_class, sets)
    return _score_documents(documents, sets, [smoothing], score_fn)


def _score_documents(
    documents: pa.Table,
    sets: FeatureSets,
    smoothings: Sequence[float],
    score_fn: Callable,
) -> pa.Table:
    n_rows, results = len(documents), []
    for smoothing in smoothings:
        scores = score_fn(smoothing)
        results += [
            with_columns(
                documents,
                feature_set=pa.repeat(name, n_rows),
                smoothing=np.full(n_rows, float(smoothing)),
                scores=to_lists(scores[name]) if scores else pa.nulls(n_rows),
            )
            for name in sets
        ]
    return pa.concat_tables(results)


def _compute_scores(
    documents: pa.Table,
    found: Mapping[str, _TermOccurrences],
    counts: Mapping[str, np.ndarray],
    n_class: np.ndarray,
    sets: FeatureSets,
    smoothing: float,
) -> dict[str, np.ndarray]:
    (n_class,), n_labels = _out_of_fold_counts(n_class[None]), n_class.shape[1]
    smoothed = np.where(n_class > 0, n_class + smoothing, 0)
    with np.errstate(divide="ignore"):
        log_prior = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    n_rows = len(documents)
    fold = (
        documents["fold"].to_numpy() - 1 if len(n_class) > 1 else np.zeros(n_rows, int)
    )

    log_numerator = {}
    doc_weight = {}
    label_totals = {}
    for block, (row, term, idf) in found.items():
        train_counts = _out_of_fold_counts(counts[block].reshape(-1, *n_class.shape))
        term_weights = train_counts * idf[:, None, None] + smoothing
        # There are many tokens, so gather their per-term values one label at a time.
        logs = (np.log(term_weights) * idf[:, None, None]).reshape(-1, n_labels).T
        flat_index = term.astype(np.int64) * len(n_class) + fold[row]
        log_numerator[block] = np.stack(
            [np.bincount(row, log[flat_index], n_rows) for log in logs], axis=1
        )
        doc_weight[block] = np.bincount(row, idf[term], n_rows)[:, None]
        label_totals[block] = term_weights.sum(axis=0)

    scores = {}
    for name, blocks in sets.items():
        total = sum(label_totals[block] for block in blocks)
        log_total = np.log(np.where(total > 0, total, 1))[fold]
        scores[name] = log_prior[fold] + sum(
            log_numerator[b] - doc_weight[b] * log_total for b in blocks
        )
    return scores


def _out_of_fold_counts(counts: np.ndarray) -> np.ndarray:
    """Sum (term, fold, label) counts over the other folds. A single fold is returned unchanged."""
    return counts.sum(axis=1, keepdims=True) - counts if counts.shape[1] > 1 else counts


def _get_block_names(sets: FeatureSets) -> set[str]:
    return {block for blocks in sets.values() for block in blocks}


def _filter_by_block(terms: pa.Table, block: str) -> pa.Table:
    return terms.filter(pc.equal(terms["block"], block))


def _tokenize(texts: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Return the document index of each token, and the flattened tokens."""
    tokens = texts.combine_chunks()
    if not pa.types.is_list(tokens.type):
        # Produces the same tokens as `functions.text.pieces`.
        trimmed = pc.if_else(pc.equal(tokens, " "), None, pc.utf8_rtrim(tokens, " "))
        tokens = pc.split_pattern(trimmed, " ")
    return tokens.value_parent_indices().to_numpy(), tokens.flatten()


def _encode_terms(
    texts: pa.ChunkedArray, stop_words: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Drop stop words and return each token's document and term index, plus the distinct terms."""
    row, tokens = _tokenize(texts)
    encoded = tokens.dictionary_encode(null_encoding="encode")
    is_stop_word = pc.is_in(
        encoded.dictionary, pa.array([*stop_words, None], tokens.type)
    )
    term_ids = np.flatnonzero(~is_stop_word.to_numpy(zero_copy_only=False))
    return *_reindex_terms(
        row, encoded.indices.to_numpy(), term_ids
    ), encoded.dictionary.take(term_ids)


def _reindex_terms(
    row: np.ndarray, term: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Filter occurrences to `term_ids` and reindex each term by its position in that array."""
    index_map = np.full(term.max(initial=0) + 1, -1)
    index_map[term_ids] = np.arange(len(term_ids))
    term = index_map[term]
    return row[term >= 0], term[term >= 0]


def _document_frequencies(row: np.ndarray, term: np.ndarray, n_rows: int) -> np.ndarray:
    pair_keys = np.sort(term * n_rows + row)
    return np.bincount(pair_keys[np.diff(pair_keys, prepend=-1) > 0] // n_rows)


def _count_by_cell(
    term: np.ndarray, cell: np.ndarray, n_terms: int, n_cells: int
) -> np.ndarray:
    """Count occurrences by term and cell, ignoring out-of-range cells."""
    flat_index = (term * n_cells + cell)[(cell >= 0) & (cell < n_cells)].astype(
        np.int64
    )
    return np.bincount(flat_index, minlength=n_terms * n_cells).reshape(-1, n_cells)


def _hash_terms(terms: pa.StringArray) -> np.ndarray:
    """Return a 32-bit hash of each term that depends only on its bytes."""
    _, offsets, data = terms.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(terms) + 1, 4 * terms.offset)
    term_bytes = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    positions = concat_ranges(np.zeros(len(terms), np.int64), np.diff(bounds))
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(hash_with_seeds(0, positions * 256 + term_bytes))
    )
    return (np.diff(prefix_sums[bounds - bounds[0]]) >> 32).astype(np.int64)


def _idf(df: np.ndarray, n_documents: int, use_idf: bool) -> np.ndarray:
    return np.log((n_documents + 1) / (df + 1)) if use_idf else np.ones(len(df))


def _fit_local_vocabulary(texts: pa.ChunkedArray, rules: TermRules) -> _TermOccurrences:
    """Fit a vocabulary on `texts`, with the same terms and ordering as `fit_vocabulary`."""
    row, term, terms = _encode_terms(texts, rules.stop_words)
    df = _document_frequencies(row, term, len(texts))
    frequent = np.flatnonzero(df >= rules.min_df)
    term_counts = pa.table(
        {"total": np.bincount(term)[frequent], "term": terms.take(frequent)}
    )
    order = pc.sort_indices(
        term_counts, [("total", "descending"), ("term", "ascending")]
    )
    top_terms = frequent[order.to_numpy()[: rules.max_terms]]
    return _TermOccurrences(
        *_reindex_terms(row, term, top_terms),
        _idf(df[top_terms], len(texts), rules.use_idf),
    )


def _match_terms(
    texts: pa.ChunkedArray, terms: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and term index of each token found in `terms`."""
    row, tokens = _tokenize(texts)
    term = pc.index_in(tokens, terms["term"].combine_chunks()).fill_null(-1).to_numpy()
    in_vocabulary = term >= 0
    return row[in_vocabulary], term[in_vocabulary]
