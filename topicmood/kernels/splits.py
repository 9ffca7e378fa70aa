"""Select the best Gini splits for one tree level from its label histogram.

A node is encoded as one integer: its tree index times `NODES_PER_TREE`, plus its node ID. The root
has ID 1, and the children of node i are 2i and 2i + 1.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from topicmood.kernels.arrays import find_runs

# Without quantile binning, only this many of a feature's lowest thresholds are considered.
MAX_THRESHOLDS = 31
# Gains within this tolerance are tied. A split's gain must also exceed it.
GAIN_TIE_TOLERANCE = 1e-12
# Sentinel feature for leaves. Histograms assign it to every row, so its counts are node totals.
NO_FEATURE = -1
NODES_PER_TREE = 2**31


class Histogram(NamedTuple):
    """Entries of per-label counts, sorted by node and cell. A cell is a (feature, weight) pair."""

    node: np.ndarray
    cell: np.ndarray
    counts: np.ndarray
    cell_feature: np.ndarray
    cell_weight: np.ndarray

    @property
    def feature(self) -> np.ndarray:
        return self.cell_feature[self.cell]

    def lines(self, kept: np.ndarray) -> Histogram:
        return self._replace(
            node=self.node[kept], cell=self.cell[kept], counts=self.counts[kept]
        )


class Nodes(NamedTuple):
    """Tree nodes in columnar form. Leaves have the feature `NO_FEATURE`."""

    node: np.ndarray
    n_rows: np.ndarray
    prediction: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray


class CandidateSplits(NamedTuple):
    """One split per histogram entry, sending that weight and higher ones to the right child."""

    threshold: np.ndarray
    right: np.ndarray
    gain: np.ndarray
    is_best: np.ndarray


class Thresholds(NamedTuple):
    """Per tree and cell, the feature's lowest threshold and its lowest above the cell's weight.

    Infinity means there is no such threshold. Tree indices are relative to `first_tree`.
    """

    first_tree: int
    lowest: np.ndarray


def compute_thresholds(root: Histogram, max_bins: np.ndarray) -> Thresholds:
    """Compute thresholds as midpoints between a feature's adjacent weights in a tree's training set.

    `max_bins` holds the tree's bin limit for each histogram entry. Where it is 0, the lowest
    midpoints are selected. Otherwise, all midpoints are selected if there are fewer than
    `max_bins`, or else those nearest to the quantiles.
    """
    weight = root.cell_weight[root.cell]
    n_rows = root.counts.sum(axis=1)
    node_starts, node_idx = find_runs(root.node)
    run_starts, run_idx = find_runs(root.node, root.feature)
    n_total = n_rows[node_starts][node_idx]
    entry_idx = np.arange(len(run_idx))
    cum_rows = np.append(0, np.cumsum(n_rows))
    run_ends = np.append(run_starts[1:], len(run_idx))[run_idx]

    # An entry's candidate is the midpoint just below its weight, if any row has a lower weight.
    n_below = n_total - (cum_rows[run_ends] - cum_rows[:-1])
    midpoint = (
        weight + np.where(entry_idx == run_starts[run_idx], 0, np.roll(weight, 1))
    ) / 2
    rank = entry_idx - run_starts[run_idx] + (n_below[run_starts] > 0)[run_idx]
    is_selected = np.where(
        max_bins, rank[run_ends - 1] < max_bins, rank <= MAX_THRESHOLDS
    )
    to_bin = np.flatnonzero((max_bins > 0) & ~is_selected & (rank > 0))
    # Count the quantiles strictly closer to this candidate's `n_below` than to the next one's.
    n_quantiles = ((2 * n_below + n_rows)[to_bin] * max_bins[to_bin] - 1) // (
        2 * n_total[to_bin]
    )
    is_selected[to_bin] = _select_quantile_candidates(rank[to_bin], n_quantiles)
    is_selected &= rank > 0

    next_selected = np.minimum.accumulate(
        np.where(is_selected, entry_idx, len(run_idx))[::-1]
    )[::-1]
    threshold_idx = np.append(next_selected, len(run_idx))[
        np.stack([run_starts[run_idx], entry_idx + 1])
    ]
    tree = root.node // NODES_PER_TREE
    lowest = np.full((2, tree[-1] - tree[0] + 1, len(root.cell_feature)), np.inf)
    thresholds = np.where(
        threshold_idx < run_ends, midpoint.take(threshold_idx, mode="clip"), np.inf
    )
    lowest[:, tree - tree[0], root.cell] = thresholds
    return Thresholds(tree[0], lowest)


def find_candidate_splits(
    histogram: Histogram, thresholds: Thresholds
) -> CandidateSplits:
    """Score every candidate split and flag those tied for their node's highest gain."""
    node = histogram.node
    cell = histogram.cell
    feature = histogram.feature
    node_starts, node_idx = find_runs(node)
    has_lower = np.append(
        False, (feature[1:] == feature[:-1]) & (feature[1:] != NO_FEATURE)
    )
    right = histogram.counts.astype(float)
    # Few features have multiple weights in a node. Accumulate their counts from the highest down.
    upper_idx = np.flatnonzero(has_lower & ~np.roll(has_lower, -1))
    while len(upper_idx):
        right[upper_idx - 1] += right[upper_idx]
        upper_idx = upper_idx[has_lower[upper_idx - 1]] - 1

    total = right[node_starts]
    left = total.take(node_idx, axis=0) - right
    impurity_decrease = (
        _weighted_purity(left)
        + _weighted_purity(right)
        - _weighted_purity(total)[node_idx]
    )
    # The lowest threshold that produces a split is the first above the node's next lower weight.
    lower_cell = np.where(has_lower, np.roll(cell, 1), cell)
    tree = node // NODES_PER_TREE - thresholds.first_tree
    threshold = thresholds.lowest[has_lower.view(np.int8), tree, lower_cell]
    is_valid = threshold < histogram.cell_weight[cell]
    gain = np.where(is_valid, impurity_decrease / total.sum(axis=1)[node_idx], 0)
    max_gain = np.maximum.reduceat(gain, node_starts)
    return CandidateSplits(
        threshold, right, gain, gain >= max_gain[node_idx] - GAIN_TIE_TOLERANCE
    )


def grow_next_level(
    histogram: Histogram, thresholds: Thresholds, max_depth: int
) -> Nodes:
    """Return the histogram's nodes with their best splits, plus children known to be leaves."""
    candidates = find_candidate_splits(histogram, thresholds)
    node_starts = np.flatnonzero(histogram.cell == 0)
    tied_idx = np.flatnonzero(candidates.is_best)
    best_idx = tied_idx[np.searchsorted(tied_idx, node_starts)]
    node = histogram.node[best_idx]
    total = candidates.right[node_starts]
    right = candidates.right[best_idx]
    node_id = node % NODES_PER_TREE
    should_split = (
        np.maximum.reduceat(candidates.gain, node_starts) > GAIN_TIE_TOLERANCE
    ) & (node_id < 2**max_depth)

    child = np.concatenate([(node + node_id + side)[should_split] for side in (0, 1)])
    child_total = np.vstack([(total - right)[should_split], right[should_split]])
    is_leaf = (child % NODES_PER_TREE >= 2**max_depth) | (
        (child_total > 0).sum(axis=1) == 1
    )
    total = np.vstack([total, child_total[is_leaf]])
    leaf_zeros = np.zeros(is_leaf.sum(), int)
    feature = np.where(
        should_split, histogram.cell_feature[histogram.cell[best_idx]], NO_FEATURE
    )
    return Nodes(
        node=np.append(node, child[is_leaf]),
        n_rows=total.sum(axis=1),
        prediction=total.argmax(axis=1),
        feature=np.append(feature, leaf_zeros + NO_FEATURE),
        threshold=np.append(
            np.where(should_split, candidates.threshold[best_idx], 0), leaf_zeros
        ),
        gain=np.append(candidates.gain[best_idx], leaf_zeros),
    )


def _select_quantile_candidates(
    rank: np.ndarray, n_quantiles: np.ndarray
) -> np.ndarray:
    """Return a mask of the selected candidates, which are ranked from 1 within each feature.

    A candidate is selected if its `n_quantiles` exceeds the number of candidates selected before
    it. The number skipped is therefore the running maximum of `rank - n_quantiles`, floored at 0.
    """
    run_offset = np.cumsum(rank == 1) * (len(rank) + 1)
    n_skipped = (
        np.maximum.accumulate(np.maximum(rank - n_quantiles, 0) + run_offset)
        - run_offset
    )
    return n_skipped == np.where(rank == 1, 0, np.roll(n_skipped, 1))


def _weighted_purity(counts: np.ndarray) -> np.ndarray:
    """Return the row count multiplied by (1 - Gini impurity)."""
    ones = np.ones(counts.shape[1])
    return (counts * counts) @ ones / np.maximum(counts @ ones, 1)
