"""Per-partition kernels for decision tree training and prediction: label counting and row routing.

A topic has one tree per held-out fold and ensemble *member*, and each member has a `TreeSpec`. All
trees are trained together; those of fold 0 hold out no data. Tasks exchange partial histograms
(`pieces`), serialized as one compressed row per partition and feature bucket.

The trees of a large topic mostly choose the same splits. Each partition is therefore counted once
for all nodes with the same path conditions, and a tree's histogram is the sum over all partitions
minus those of its held-out fold.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicmood.kernels.arrays import (
    entries,
    make_group_table,
    factorize_cells,
    concat_ranges,
    dense_rank,
    find_runs,
    to_lists,
    with_columns,
)
from topicmood.kernels.draws import (
    sample_feature_subsets,
    hash_with_seeds,
    derive_group_seed,
    sample_with_replacement,
)
from topicmood.kernels.packed import from_bytes, to_bytes, encode_cells
from topicmood.kernels.splits import (
    NO_FEATURE,
    NODES_PER_TREE,
    Histogram,
    Nodes,
    Thresholds,
    find_candidate_splits,
    grow_next_level,
    compute_thresholds,
)
from topicmood.kernels.terms import FeatureSets, TermRules, fit_and_vectorize

# A weight that exceeds a threshold by at most this much still goes to the left child.
THRESHOLD_TOLERANCE = 1e-9
# Minimum buckets per topic. More are used if a bucket would exceed `BUCKET_FEATURES` features.
FEATURE_BUCKETS = 8
BUCKET_FEATURES = 2**11

_PART_COLUMNS = ("part_fold", "part")


class TreeSpec(NamedTuple):
    """Binning, bootstrap and per-node feature sampling options for one tree."""

    max_bins: int | None = None
    bootstrap: bool = False
    samples_features: bool = False


class Settings(NamedTuple):
    """Training settings. `key` lists the grouping columns; a tree ID is fold * members + member."""

    key: Sequence[str]
    folds: Sequence[int]
    n_labels: int
    max_depth: int
    recipes: Sequence[TreeSpec] = (TreeSpec(),)
    seed: int = 0

    @property
    def trees(self) -> np.ndarray:
        members = np.arange(len(self.recipes))
        return np.add.outer(np.multiply(self.folds, len(members)), members).ravel()

    def is_plain(self, nodes: np.ndarray) -> np.ndarray:
        """Return whether each node's tree uses neither bootstrapping nor feature sampling."""
        is_randomized = np.array(
            [r.bootstrap or r.samples_features for r in self.recipes]
        )
        return ~is_randomized[self._members(nodes)]

    def thresholds(self, root: Histogram) -> Thresholds:
        max_bins = np.array([spec.max_bins or 0 for spec in self.recipes])
        return compute_thresholds(root, max_bins[self._members(root.node)])

    def considered(self, group: pa.Table, nodes: np.ndarray) -> np.ndarray | None:
        """Return a (node, feature) mask of split candidates, or None if no node samples features.

        The last column represents `NO_FEATURE` and is always true.
        """
        is_sampled = np.array([r.samples_features for r in self.recipes])[
            self._members(nodes)
        ]
        if not is_sampled.any():
            return None
        n_features = group["n_features"][0].as_py()
        seeds = hash_with_seeds(
            derive_group_seed(group, self.key, self.seed), nodes[is_sampled]
        )
        feature_mask = np.ones((len(nodes), n_features + 1), bool)
        feature_mask[is_sampled, :-1] = sample_feature_subsets(seeds, n_features)
        return feature_mask

    def counted(self, group: pa.Table, nodes: np.ndarray) -> np.ndarray | None:
        """Like `considered`, but mask the features that need label counts for nodes of one level.

        Thresholds are computed at the root, so it counts every feature a descendant may consider.
        """
        if nodes[0] % NODES_PER_TREE > 1:
            return self.considered(group, nodes)
        n_internal = max(2**self.max_depth - 1, 1)
        if n_internal**2 >= group["n_features"][0].as_py():
            return None
        masks = self.considered(
            group, np.add.outer(nodes, np.arange(n_internal)).ravel()
        )
        return (
            None
            if masks is None
            else masks.reshape(len(nodes), n_internal, -1).any(axis=1)
        )

    def considered_lines(self, group: pa.Table, histogram: Histogram) -> Histogram:
        starts, slot = find_runs(histogram.node)
        feature_mask = self.considered(group, histogram.node[starts])
        if feature_mask is None:
            return histogram
        return histogram.lines(feature_mask[slot, histogram.feature])

    def _members(self, nodes: np.ndarray) -> np.ndarray:
        return nodes // NODES_PER_TREE % len(self.recipes)


def grow(vectors: pa.Table, settings: Settings) -> pa.Table:
    """Train all trees of a single-partition topic and return their nodes."""
    rows = _EncodedRows(
        with_columns(vectors, cells=encode_cells(vectors)["cells"]), settings
    )
    levels = []
    for initial in rows.walks(settings.trees, n_draws={}):
        traversal = initial
        while len(traversal.node):
            feature_mask = settings.considered(vectors, traversal.node)
            histogram = rows.histogram(traversal, feature_mask)
            if traversal is initial:
                thresholds = settings.thresholds(histogram)
            elif feature_mask is not None:
                # Only the features seen at this level need thresholds.
                is_seen = np.zeros((len(initial.node), feature_mask.shape[1]), bool)
                is_seen[
                    np.searchsorted(initial.node, histogram.node) - 1, histogram.feature
                ] = True
                thresholds = settings.thresholds(rows.histogram(initial, is_seen))
            levels.append(grow_next_level(histogram, thresholds, settings.max_depth))
            traversal = rows.descend(traversal, levels[-1])
    return _to_node_table(vectors, settings, Nodes(*map(np.concatenate, zip(*levels))))


def cross_validate(
    documents: pa.Table, sets: FeatureSets, rules: TermRules, settings: Settings
) -> pa.Table:
    """Vectorize a single-partition topic, train its trees and return out-of-fold predictions."""
    by_set = fit_and_vectorize(documents, sets, rules)
    return pa.concat_tables(
        route(v, grow(v, settings), True, settings.max_depth) for v in by_set
    )


def share_draws(sizes: pa.Table, settings: Settings) -> pa.Table:
    """Allocate each member's `n_draws` across one `fold`'s training partitions by row `count`.

    Sampling N of N rows with replacement is equivalent to a multinomial allocation of N draws to
    the partitions, followed by sampling within each.
    """
    sizes = sizes.sort_by([(name, "ascending") for name in _PART_COLUMNS])
    n_rows = sizes["count"].to_numpy()
    rng = np.random.default_rng(
        derive_group_seed(sizes, [*settings.key, "fold"], settings.seed)
    )
    n_draws = rng.multinomial(
        n_rows.sum(), n_rows / n_rows.sum(), len(settings.recipes)
    )
    return with_columns(sizes, n_draws=to_lists(n_draws.T))


def count_labels(
    packed: pa.Table, known: pa.Table, settings: Settings
) -> pa.Table | None:
    """Compute one packed partition's partial histograms for the open (not yet grown) nodes.

    `known` holds the nodes grown so far, plus the partition's `share_draws` rows if any tree uses
    bootstrapping.
    """
    if not len(packed):
        return None
    n_members = len(settings.recipes)
    is_node = pc.field("node_id").is_valid()
    nodes = _read_nodes(known.filter(is_node), n_members)
    n_draws = {
        allocation["fold"] * n_members + member: count
        for allocation in known.filter(~is_node).to_pylist()
        for member, count in enumerate(allocation["n_draws"])
    }
    node_mapping = _find_equivalent_nodes(nodes, settings)
    if not len(node_mapping):
        return None
    key, (vectors,) = [*settings.key, "n_features", *_PART_COLUMNS], from_bytes(
        packed["vectors"]
    )
    vectors = make_group_table(
        packed, key, **dict(zip(vectors.column_names, vectors.columns))
    )
    rows = _EncodedRows(vectors, settings)
    canonical_nodes = np.unique(node_mapping["counted_as"].to_numpy())
    n_buckets = max(
        FEATURE_BUCKETS, -(-packed["n_features"][0].as_py() // BUCKET_FEATURES)
    )
    part_fold = packed["part_fold"][0].as_py()
    batches = []
    for traversal in rows.walks(
        np.unique(canonical_nodes // NODES_PER_TREE), n_draws, shares_counts=True
    ):
        while len(traversal.node) and traversal.node[0] in nodes.node:
            traversal = rows.descend(traversal, nodes)
        traversal = traversal.only(np.isin(traversal.node, canonical_nodes))
        if len(traversal.node):
            batch = rows.histogram(traversal, settings.counted(vectors, traversal.node))
            batches.append(
                (batch.node, *map(_downcast_counts, (batch.cell, batch.counts)))
            )
    if not batches:
        return None
    histogram = Histogram(*map(np.concatenate, zip(*batches)), *rows.cells)
    batches.clear()
    bucket_ids = _downcast_counts(histogram.cell_feature % n_buckets)[histogram.cell]
    is_total, tables = histogram.cell == 0, []
    for bucket in range(n_buckets):
        bucket_hist = histogram.lines(np.flatnonzero(is_total | (bucket_ids == bucket)))
        columns = _pack_histogram(
            bucket_hist, settings.is_plain(bucket_hist.node) * part_fold, node_mapping
        )
        tables.append(make_group_table(packed, key, bucket=[bucket], **columns))
    return pa.concat_tables(tables)


def add_pieces(pieces: pa.Table, key: Sequence[str]) -> pa.Table:
    """Merge one bucket's partial histograms across partitions, keeping folds separate."""
    if len(pieces) == 1:
        return pieces
    partials, fold, node_mapping = _unpack_histograms(pieces)
    n_folds = fold.max(initial=0) + 1
    merged, _ = _sum_histogram_rows(
        partials._replace(node=partials.node * n_folds + fold)
    )
    node, fold = np.divmod(merged.node, n_folds)
    return make_group_table(
        pieces, key, **_pack_histogram(merged._replace(node=node), fold, node_mapping)
    )


def add_by_tree(pieces: pa.Table, key: Sequence[str], settings: Settings) -> pa.Table:
    """Merge all partial histograms of one bucket into one with separate rows for each tree."""
    return make_group_table(
        pieces, key, **_pack_histogram(_aggregate_by_tree(pieces, settings))
    )


def shortlist(pieces: pa.Table, settings: Settings, at_root: bool) -> pa.Table | None:
    """Merge one bucket's histograms, keeping each tree's features that best split some node."""
    shortlists = []
    for histogram in _aggregate_by_fold(pieces, settings):
        root, level = _split_root_and_level(histogram, at_root)
        if not len(level.node):
            continue
        level = settings.considered_lines(pieces, level) if at_root else level
        candidates = find_candidate_splits(level, settings.thresholds(root))
        best = level.lines(candidates.is_best & (candidates.gain > 0))
        tree_feature_keys = (
            h.node - h.node % NODES_PER_TREE + h.feature for h in (histogram, best)
        )
        keep_mask = pc.is_in(*map(pa.array, tree_feature_keys)).to_numpy(
            zero_copy_only=False, writable=True
        )
        # Every bucket contains the node totals, so emit them only once to avoid double counting.
        keep_mask[histogram.cell == 0] = pieces["bucket"][0].as_py() == 0
        shortlists.append(histogram.lines(keep_mask))
    if not shortlists:
        return None
    key = [*settings.key, "n_features", "bucket"]
    return make_group_table(
        pieces, key, **_pack_histogram(_concat_histograms(shortlists))
    )


def choose_splits(shortlists: pa.Table, settings: Settings, at_root: bool) -> pa.Table:
    """Choose the best splits and return the next level of nodes for one topic's trees."""
    root, level = _split_root_and_level(
        _aggregate_by_tree(shortlists, settings), at_root
    )
    nodes = grow_next_level(level, settings.thresholds(root), settings.max_depth)
    return _to_node_table(shortlists, settings, nodes)


def route(
    vectors: pa.Table, trees: pa.Table, by_fold: bool, max_depth: int
) -> pa.Table | None:
    """Predict each row with every tree of its fold, and take the majority vote.

    The leaf `node_id` and the `path_predictions` come from the first ensemble member.
    """
    if not len(vectors):
        return None
    if not len(trees):
        names = ("node_id", "prediction", "path_predictions", "member_predictions")
        return with_columns(vectors, **dict.fromkeys(names, pa.nulls(len(vectors))))
    n_members = pc.max(trees["member"]).as_py() + 1
    order = [(name, "ascending") for name in ("fold", "member", "node_id")]
    nodes = _read_nodes(trees.sort_by(order), n_members)
    weights = _SparseWeights(*entries(vectors))
    rows = np.arange(len(vectors))
    fold = (
        vectors["fold"].to_numpy().astype(np.int64) if by_fold else np.zeros_like(rows)
    )

    tree = fold * n_members + np.arange(n_members)[:, None]
    node_idx = np.searchsorted(nodes.node, tree * NODES_PER_TREE + 1)
    path = [node_idx[0]]
    for _ in range(max_depth):
        child_idx = np.searchsorted(nodes.node, weights.child(rows, nodes, node_idx))
        node_idx = np.where(nodes.feature[node_idx] == NO_FEATURE, node_idx, child_idx)
        path.append(node_idx[0])
    member_predictions = nodes.prediction[node_idx]
    votes = [
        (member_predictions == label).sum(axis=0)
        for label in range(member_predictions.max() + 1)
    ]
    return with_columns(
        vectors,
        node_id=nodes.node[node_idx[0]] % NODES_PER_TREE,
        prediction=np.argmax(votes, axis=0),
        path_predictions=to_lists(nodes.prediction[np.stack(path, axis=1)]),
        member_predictions=to_lists(member_predictions.T),
    )


class _SparseWeights:
    """Lookup over sparse vector entries sorted by row and feature. Missing entries default to 0."""

    def __init__(
        self, row: np.ndarray, feature: np.ndarray, weight: np.ndarray
    ) -> None:
        self._address = np.append((row << 32) + feature, np.iinfo(np.int64).max)
        self._weight = np.append(weight, 0)

    def child(self, row: np.ndarray, nodes: Nodes, node_idx: np.ndarray) -> np.ndarray:
        """Return the child that each row is routed to from its current node at `node_idx`."""
        lookup_key = (row << 32) + nodes.feature[node_idx]
        entry = np.searchsorted(self._address, lookup_key)
        weight = np.where(self._address[entry] == lookup_key, self._weight[entry], 0)
        left = nodes.node + nodes.node % NODES_PER_TREE
        return left[node_idx] + (
            weight > nodes.threshold[node_idx] + THRESHOLD_TOLERANCE
        )


class _TreeTraversal(NamedTuple):
    """Row-to-node assignments for a batch of `trees` with open nodes `node`, both sorted ascending.

    `times` and `slot` are indexed by tree and row: `times` is the row's sample count, and `slot` is
    the index of its current node in `node`. Rows at no open node get the sentinel `len(node)`.
    """

    trees: np.ndarray
    node: np.ndarray
    times: np.ndarray
    slot: np.ndarray

    def only(self, mask: np.ndarray) -> _TreeTraversal:
        if mask.all():
            return self
        slot_map = np.append(
            np.where(mask, np.cumsum(mask) - 1, mask.sum()), mask.sum()
        )
        return self._replace(node=self.node[mask], slot=slot_map.take(self.slot))


class _EncodedRows:
    """Vectors from `encode_cells`, with each entry's cell and label combined into one integer code.

    Entries are sorted by code, so a node scans only the entries of the features it needs.
    """

    # Batch trees into arrays of about this many elements; larger ones no longer fit in cache.
    _BATCH_ENTRIES = 2**17

    def __init__(self, vectors: pa.Table, settings: Settings) -> None:
        self._vectors, self._settings = vectors, settings
        self._fold, self._label = (
            vectors[name].to_numpy() for name in ("fold", "label")
        )
        (cell_lists,) = vectors["cells"].chunks
        feature, weight = (
            values.to_numpy() for values in cell_lists.values.dictionary.flatten()
        )
        is_positive = weight > 0
        self.cells = np.append(NO_FEATURE, feature[is_positive]), np.append(
            0.0, weight[is_positive]
        )
        self._n_codes = len(self.cells[0]) * settings.n_labels

        # There are many entries, so sort them in place. Zero-weight entries sort last.
        cell_keys = (
            np.where(
                is_positive, np.cumsum(is_positive) * settings.n_labels, self._n_codes
            )
            << 32
        )
        row_keys = (self._label.astype(np.int64) << 32) + np.arange(len(vectors))
        sort_keys = np.append(
            row_keys, np.repeat(row_keys, cell_lists.value_lengths().to_numpy())
        )
        sort_keys[len(vectors) :] += cell_keys[cell_lists.values.indices.to_numpy()]
        sort_keys.sort()
        self._code = sort_keys[: sort_keys.searchsorted(self._n_codes << 32)]
        self._row = self._code & (2**32 - 1)
        self._code >>= 32
        first_cells = self.cells[0].searchsorted(
            np.arange(vectors["n_features"][0].as_py() + 1)
        )
        self._first = np.searchsorted(self._code, first_cells * settings.n_labels)

    def walks(
        self, trees: np.ndarray, n_draws: Mapping[int, int], shares_counts: bool = False
    ) -> Iterator[_TreeTraversal]:
        """Yield root-level traversals, batching trees by whether they sample features.

        A bootstrapped tree samples its `n_draws` rows, defaulting to its training set size. With
        `shares_counts`, a non-randomized tree holds out no rows, as other folds reuse its counts.
        """
        specs = self._settings.recipes
        is_sampled = np.array([spec.samples_features for spec in specs])[
            trees % len(specs)
        ]
        sampled_entries = len(self._fold) + len(self._code) // isqrt(len(self._first))
        for tree_group, size in (
            (trees[~is_sampled], len(self._code)),
            (trees[is_sampled], sampled_entries),
        ):
            batch_size = max(1, self._BATCH_ENTRIES // size)
            for start in range(0, len(tree_group), batch_size):
                batch = tree_group[start : start + batch_size]
                roots = batch * NODES_PER_TREE + 1
                sample_counts = np.stack(
                    [self._times_trained(tree, n_draws) for tree in batch]
                )
                sample_counts[shares_counts & self._settings.is_plain(roots)] = 1
                slot = np.where(
                    sample_counts, np.arange(len(batch))[:, None], len(batch)
                )
                yield _TreeTraversal(batch, roots, sample_counts, slot).only(
                    sample_counts.any(axis=1)
                )

    def descend(self, traversal: _TreeTraversal, nodes: Nodes) -> _TreeTraversal:
        """Follow the splits of `nodes` one level down, and drop the rows that reach a leaf."""
        order = np.argsort(nodes.node)
        node_idx = order[np.searchsorted(nodes.node, traversal.node, sorter=order)]
        parent = np.flatnonzero(nodes.feature[node_idx] != NO_FEATURE)
        child = np.add.outer(
            (traversal.node + traversal.node % NODES_PER_TREE)[parent], [0, 1]
        )
        child_idx = order.take(
            np.searchsorted(nodes.node, child, sorter=order), mode="clip"
        )
        is_open = (nodes.node[child_idx] != child) | (
            nodes.feature[child_idx] != NO_FEATURE
        )
        n_open = is_open.sum()
        if not n_open:
            return traversal.only(np.zeros(len(traversal.node), bool))
        child_slots = np.full((len(traversal.node) + 1, 2), n_open)
        child_slots[parent] = np.where(
            is_open, np.cumsum(is_open).reshape(-1, 2) - 1, n_open
        )

        next_slot = child_slots[:, 0].take(traversal.slot)
        slot, code, flat_index = self._holders(
            traversal, parent, nodes.feature[node_idx[parent]]
        )
        weight = self.cells[1][code // self._settings.n_labels]
        is_right = weight > (nodes.threshold[node_idx] + THRESHOLD_TOLERANCE)[slot]
        next_slot.put(flat_index[is_right], child_slots[slot[is_right], 1])
        return traversal._replace(node=child[is_open], slot=next_slot)

    def histogram(
        self, traversal: _TreeTraversal, feature_mask: np.ndarray | None
    ) -> Histogram:
        """Count active rows by node, cell and label, restricted to `feature_mask` if given."""
        n_cells = len(self.cells[0])
        n_labels = self._settings.n_labels
        code, n_rows = (
            self._count_all(traversal)
            if feature_mask is None
            else self._count(traversal, feature_mask)
        )
        row_key = code // n_labels
        starts, row_idx = find_runs(row_key)
        counts = np.bincount(
            code + (row_idx - row_key) * n_labels, n_rows, len(starts) * n_labels
        )
        counts = counts.astype(np.int64).reshape(-1, n_labels)
        slot = row_key[starts] // n_cells
        return Histogram(
            traversal.node[slot], row_key[starts] - slot * n_cells, counts, *self.cells
        )

    def _count_all(self, traversal: _TreeTraversal) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct codes, each offset by `slot * _n_codes`, and their counts."""
        end = len(traversal.node) * self._n_codes
        code = (traversal.slot * self._n_codes).take(self._row, axis=1)
        code += self._code
        if traversal.times.max() > 1:
            code = np.repeat(code, traversal.times.take(self._row, axis=1).ravel())
        if end <= 2 * code.size:
            n_rows = np.bincount(code.ravel())[:end]
            code = np.flatnonzero(n_rows > 0)
            return code, n_rows[code]
        dtype = np.promote_types(np.min_scalar_type(end), np.uint32)
        code, n_rows = np.unique(code[code < end].astype(dtype), return_counts=True)
        return code.astype(np.int64), n_rows

    def _count(
        self, traversal: _TreeTraversal, feature_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `_count_all`, but only for each node's selected features. Codes may be repeated."""
        slot, feature = np.divmod(np.flatnonzero(feature_mask), feature_mask.shape[1])
        is_feature = feature < feature_mask.shape[1] - 1
        n_labels = self._settings.n_labels
        slot, code, flat_index = self._holders(
            traversal, slot[is_feature], feature[is_feature]
        )
        totals = np.bincount(
            (traversal.slot * n_labels + self._label).ravel(), traversal.times.ravel()
        )
        nonzero = np.flatnonzero(totals[: len(traversal.node) * n_labels])
        total_codes = nonzero // n_labels * self._n_codes + nonzero % n_labels
        code = np.append(total_codes, slot * self._n_codes + code)
        order = np.argsort(code, kind="stable")
        return (
            code[order],
            np.append(totals[nonzero], traversal.times.take(flat_index))[order],
        )

    def _holders(
        self, traversal: _TreeTraversal, slot: np.ndarray, feature: np.ndarray
    ) -> list[np.ndarray]:
        """Return the slot, code and flat traversal index of each (slot, feature) pair's entries."""
        starts = self._first[feature]
        lengths = self._first[feature + 1] - self._first[feature]
        tree_offsets = np.searchsorted(
            traversal.trees, traversal.node // NODES_PER_TREE
        ) * len(self._fold)
        bounds = np.flatnonzero(np.diff(np.cumsum(lengths) // self._BATCH_ENTRIES)) + 1
        results = []
        for batch in map(slice, [0, *bounds], [*bounds, None]):
            entry = concat_ranges(starts[batch], lengths[batch])
            entry_slot = np.repeat(slot[batch], lengths[batch])
            flat_index = tree_offsets.take(entry_slot) + self._row.take(entry)
            matches = np.flatnonzero(traversal.slot.take(flat_index) == entry_slot)
            results.append(
                (
                    entry_slot.take(matches),
                    self._code.take(entry.take(matches)),
                    flat_index.take(matches),
                )
            )
        return [np.concatenate(column) for column in zip(*results)]

    def _times_trained(self, tree: int, n_draws: Mapping[int, int]) -> np.ndarray:
        fold, member = divmod(tree, len(self._settings.recipes))
        if not self._settings.recipes[member].bootstrap:
            return (self._fold != fold).astype(np.int64)
        rows = self._training_rows[fold]
        sample = sample_with_replacement(
            self._seeds[tree], len(rows), n_draws.get(tree, len(rows))
        )
        return np.bincount(rows[sample], minlength=len(self._fold))

    @cached_property
    def _training_rows(self) -> dict[int, np.ndarray]:
        """Training row indices per fold. The order is deterministic up to indistinguishable rows."""
        row_hash = np.zeros(len(self._fold), np.uint64)
        np.add.at(row_hash, self._row, hash_with_seeds(1, self._code))
        order = np.lexsort([row_hash, self._fold])
        return {fold: order[self._fold[order] != fold] for fold in self._settings.folds}

    @cached_property
    def _seeds(self) -> np.ndarray:
        partition_seed = derive_group_seed(
            self._vectors, [*self._settings.key, *_PART_COLUMNS], self._settings.seed
        )
        return hash_with_seeds(
            partition_seed, np.arange(self._settings.trees.max() + 1)
        )


def _find_equivalent_nodes(nodes: Nodes, settings: Settings) -> pa.Table:
    """Map each open `node` to `counted_as`, the first node with the same path conditions."""
    splits = dict(
        zip(nodes.node.tolist(), zip(nodes.feature.tolist(), nodes.threshold.tolist()))
    )
    roots = settings.trees * NODES_PER_TREE + 1
    # Randomized trees start from a unique condition, so they never share counts with other trees.
    root_keys = np.where(settings.is_plain(roots), 0, roots).tolist()
    queue = [
        (root, frozenset([root_key]))
        for root, root_key in zip(roots.tolist(), root_keys)
    ]
    canonical_nodes, node_mapping = {}, {}
    for node, conditions in queue:
        if node not in splits:
            node_mapping[node] = canonical_nodes.setdefault(conditions, node)
        elif splits[node][0] != NO_FEATURE:
            left = node + node % NODES_PER_TREE
            queue += [
                (left + side, conditions | {(*splits[node], side)}) for side in (0, 1)
            ]
    node, counted_as = np.array(sorted(node_mapping.items()), np.int64).reshape(-1, 2).T
    return pa.table({"node": node, "counted_as": counted_as})


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _pack_histogram(
    histogram: Histogram,
    fold: np.ndarray | None = None,
    node_mapping: pa.Table | None = None,
) -> dict[str, pa.Array]:
    """Serialize a histogram. Rows with a nonzero `fold` don't count for trees that hold it out."""
    columns = {
        "node": histogram.node,
        "fold": _downcast_counts(
            np.zeros_like(histogram.node) if fold is None else fold
        ),
        "feature": histogram.feature.astype(np.int32),
        "weight": histogram.cell_weight[histogram.cell],
        **{
            f"n_{label}": _downcast_counts(counts)
            for label, counts in enumerate(histogram.counts.T)
        },
    }
    mapping_bytes = (
        pa.nulls(1, pa.binary()) if node_mapping is None else to_bytes(node_mapping)
    )
    return {"lines": to_bytes(pa.table(columns)), "twins": mapping_bytes}


def _unpack_histograms(
    pieces: pa.Table,
) -> tuple[Histogram, np.ndarray, pa.Table | None]:
    """Return the concatenated rows, their folds, and the node mapping shared by all partitions."""
    columns = zip(*(table.columns for table in from_bytes(pieces["lines"])))
    arrays = (
        np.concatenate([chunk.to_numpy() for chunk in column]) for column in columns
    )
    node, fold, feature, weight, *counts = arrays
    cell, *cells = factorize_cells(feature, weight)
    (node_mapping,) = from_bytes(pieces["twins"].drop_null()[:1]) or [None]
    return (
        Histogram(node, cell, np.column_stack(counts), *cells),
        fold.astype(np.int64),
        node_mapping,
    )


def _sum_histogram_rows(histogram: Histogram) -> tuple[Histogram, np.ndarray]:
    """Sum unsorted rows by node and cell, and also return each input row's index in the result."""
    nodes, slot = dense_rank(histogram.node)
    n_cells = max(len(histogram.cell_feature), 1)
    keys, group_idx = dense_rank(slot * n_cells + histogram.cell)
    counts = _sums(group_idx, histogram.counts, len(keys))
    return (
        histogram._replace(
            node=nodes[keys // n_cells], cell=keys % n_cells, counts=counts
        ),
        group_idx,
    )


def _sums(group_idx: np.ndarray, counts: np.ndarray, n_groups: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_idx, col, n_groups).astype(np.int64) for col in counts.T]
    )


def _concat_histograms(histograms: Sequence[Histogram]) -> Histogram:
    """Concatenate the rows of histograms that share the same cells."""
    node, cell, counts = map(np.concatenate, zip(*(h[:3] for h in histograms)))
    return histograms[0]._replace(node=node, cell=cell, counts=counts)


def _aggregate_by_tree(pieces: pa.Table, settings: Settings) -> Histogram:
    """Sum partial histograms into per-node counts over each tree's training rows."""
    return _concat_histograms([*_aggregate_by_fold(pieces, settings)])


def _aggregate_by_fold(pieces: pa.Table, settings: Settings) -> Iterator[Histogram]:
    """Yield `_aggregate_by_tree` fold by fold, as expanding equivalent nodes multiplies the rows."""
    partials, fold, node_mapping = _unpack_histograms(pieces)
    total, group_idx = _sum_histogram_rows(partials)
    canonical_by_node = {
        node: node for node in total.node[find_runs(total.node)[0]].tolist()
    }
    if node_mapping is not None:
        canonical_by_node.update(
            zip(
                node_mapping["node"].to_pylist(), node_mapping["counted_as"].to_pylist()
            )
        )
    pairs = np.array(sorted(canonical_by_node.items()))
    node_folds = pairs[:, 0] // (NODES_PER_TREE * len(settings.recipes))
    for test_fold in np.unique(node_folds):
        node, counted_as = pairs[node_folds == test_fold].T
        starts, ends = (
            np.searchsorted(total.node, counted_as, side) for side in ("left", "right")
        )
        held_out = np.flatnonzero((fold == test_fold) & (fold > 0))
        train_counts = total.counts - _sums(
            group_idx[held_out], partials.counts[held_out], len(total.node)
        )
        histogram = total._replace(counts=train_counts).lines(
            concat_ranges(starts, ends - starts)
        )
        histogram = histogram._replace(node=np.repeat(node, ends - starts))
        yield histogram.lines(histogram.counts.any(axis=1))


def _split_root_and_level(
    histogram: Histogram, at_root: bool
) -> tuple[Histogram, Histogram]:
    """Separate root rows from the current level's. Every level includes the root for thresholds."""
    is_root = histogram.node % NODES_PER_TREE == 1
    return histogram.lines(is_root), histogram.lines(is_root == at_root)


def _read_nodes(table: pa.Table, n_members: int) -> Nodes:
    tree = (
        table["fold"].to_numpy().astype(np.int64) * n_members
        + table["member"].to_numpy()
    )
    node = tree * NODES_PER_TREE + table["node_id"].to_numpy()
    return Nodes(node, *(table[name].to_numpy() for name in Nodes._fields[1:]))


def _to_node_table(group: pa.Table, settings: Settings, nodes: Nodes) -> pa.Table:
    tree, node_id = np.divmod(nodes.node, NODES_PER_TREE)
    fold, member = np.divmod(tree, len(settings.recipes))
    key_columns = {"fold": fold, "member": member, "node_id": node_id}
    return make_group_table(group, settings.key, **key_columns, **nodes._asdict())
