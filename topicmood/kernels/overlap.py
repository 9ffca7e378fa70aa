"""Category overlap scoring between one tile of pool rows and one cohort of topics.

`rows` holds `row_id`, `label` and cleaned `categories`. A tile has a single label. `lines` has one
row per `topic` with its `quota`, plus optional extra rows with a null quota; in each, `words` is
space-separated or null. Scores are aggregated within the task, so pairs are never materialised.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicmood.kernels.arrays import make_group_table, concat_ranges
from topicmood.kernels.postings import Postings, CategoryStrings

# Number of topics scored per pass over the tile's words.
_SWEEP_TOPICS = 64
# Few strings have more words than this; their remaining words are summed one string at a time.
_SWEEP_WORDS = 128


def count_levels(rows: pa.Table, lines: pa.Table) -> pa.Table | None:
    """Count the tile's rows by topic and overlap."""
    if not len(rows) or not len(lines):
        return None
    tile = Tile(rows, lines)
    histograms = list(tile.histograms())
    levels = [np.flatnonzero(histogram) for histogram in histograms]
    counts = np.concatenate(
        [histogram[idx] for histogram, idx in zip(histograms, levels)]
    )
    return tile.results(levels, overlap=np.concatenate(levels), n_candidates=counts)


def best_rows(rows: pa.Table, lines: pa.Table, quality: float) -> pa.Table | None:
    """Return each topic's top `quota` rows by overlap and `row_id` that beat its `bar` cutoff."""
    if not len(rows) or not len(lines):
        return None
    tile = Tile(rows, lines)
    top_keys = [
        tile.best_merits(i, *tile.search(i, quality)) for i in range(len(tile.quotas))
    ]
    overlap, reverse_idx = np.divmod(np.concatenate(top_keys), len(rows))
    sizes = np.array([len(keys) for keys in top_keys])
    ranks = concat_ranges(np.ones_like(sizes), sizes)
    return tile.results(
        top_keys, row_id=tile.row_ids[~reverse_idx], overlap=overlap, pick_no=ranks
    )


def min_useful_overlap(n_rows: np.ndarray, quota: int, quality: float) -> int:
    """Return the pruning threshold, given the `n_rows` found so far at each overlap.

    Even if the whole quota could be filled with rows just below the threshold, the current
    selection would reach a `quality` fraction of the optimal total overlap. At quality 1, the
    threshold is the lowest selected overlap.
    """
    n_above = n_rows.sum() - np.cumsum(n_rows)
    if n_rows.sum() < quota:
        return 0
    levels = np.flatnonzero(n_above < quota)
    cum_count = quota - n_above[levels]
    cum_overlap = np.cumsum(levels * np.minimum(n_rows[levels], cum_count))
    slack = cum_overlap[-1] * (1 / quality - 1)
    return int(np.ceil(((cum_overlap + slack) / cum_count).min()))


class Tile:
    """A tile's distinct category strings, with each topic's query words, quota and cutoff.

    Rows are ranked by a sort key (*merit*): overlap * row count + number of later rows. Higher
    overlap ranks first, and ties go to the lower `row_id`.
    """

    def __init__(self, rows: pa.Table, lines: pa.Table) -> None:
        self._rows = rows.sort_by("row_id")
        self.row_ids = self._rows["row_id"].to_numpy()
        self._strings = CategoryStrings(self._rows)
        self._copies = np.bincount(self._strings.of_row)
        self._earliness = (
            len(rows) - 1 - np.argsort(self._strings.of_row, kind="stable")
        )
        self._row_starts = np.cumsum(self._copies) - self._copies

        self._searches = lines.filter(pc.field("quota").is_valid())
        self._profiles = _profiles(
            lines, self._searches["topic"], self._strings.vocabulary
        )
        self.quotas = self._searches["quota"].to_numpy()

    def search(self, at: int, quality: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate string IDs and their overlaps for the topic at index `at`.

        The postings of the topic's words are scanned in descending bound order. The candidates
        found raise the pruning threshold, and the scan stops once no unread posting can reach it.
        """
        postings, levels, level_ends = self._index
        quota, cutoff = self.quotas[at], self._bars[at]
        word_ids = self._profiles[at].values.to_numpy().astype(np.int64)
        has_word = np.zeros(len(self._strings.vocabulary), bool)
        has_word[word_ids] = True
        min_overlap = cutoff // len(self.row_ids)
        ends = level_ends[word_ids].T
        should_scan = ((ends - ends[0]).sum(axis=1) >= quota) | (
            levels <= max(min_overlap, 1)
        )

        string_ids = scores = np.zeros(0, np.int64)
        cursors = ends[0]
        for level, end in zip(levels[should_scan], ends[should_scan]):
            starts = cursors
            cursors = (
                end if level >= min_overlap else postings.ends(word_ids, min_overlap)
            )
            new_ids = _distinct_difference(
                postings.string[concat_ranges(starts, cursors - starts)], string_ids
            )
            string_ids = np.append(string_ids, new_ids)
            scores = np.append(scores, self._strings.overlaps(new_ids, has_word))
            if level > min_overlap:
                n_qualifying = self._copies[string_ids] * (
                    scores * len(self.row_ids) >= cutoff
                )
                threshold = min_useful_overlap(
                    np.bincount(scores, n_qualifying), quota, quality
                )
                min_overlap = max(min_overlap, threshold)
            if level <= min_overlap:
                return string_ids, scores
        # The remaining strings have zero overlap, so pad the quota with the earliest ones.
        padding_ids = _distinct_difference(
            np.arange(min(quota, len(self._strings))), string_ids
        )
        return np.append(string_ids, padding_ids), np.append(
            scores, np.zeros_like(padding_ids)
        )

    def best_merits(
        self, at: int, string_ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return the top `quota` sort keys at or above the cutoff, in descending order.

        Only strings whose first row makes the top `quota` need to be expanded into rows.
        """
        quota = self.quotas[at]
        base_keys = scores * len(self.row_ids)
        top_idx = _top_k_indices(
            base_keys + self._earliness[self._row_starts[string_ids]], quota
        )
        row_counts = np.minimum(self._copies[string_ids[top_idx]], quota)
        positions = concat_ranges(self._row_starts[string_ids[top_idx]], row_counts)
        sort_keys = (
            np.repeat(base_keys[top_idx], row_counts) + self._earliness[positions]
        )
        return np.sort(sort_keys[sort_keys >= self._bars[at]])[::-1][:quota].copy()

    def histograms(self) -> Iterator[np.ndarray]:
        """Yield each topic's row counts by overlap, scoring every string in batches of topics."""
        longest_first = np.argsort(-self._strings.lengths, kind="stable")
        row_counts = self._copies[longest_first].astype(float)
        for offset in range(0, len(self.quotas), _SWEEP_TOPICS):
            for scores in self._sweep(
                self._profiles.slice(offset, _SWEEP_TOPICS), longest_first
            ):
                yield np.bincount(scores, row_counts)

    def results(self, per_topic: list[np.ndarray], **columns: np.ndarray) -> pa.Table:
        topic_idx = np.repeat(
            np.arange(len(per_topic)), [len(values) for values in per_topic]
        )
        topics = self._searches["topic"].take(topic_idx)
        return make_group_table(self._rows, ["label"], topic=topics, **columns)

    @cached_property
    def _index(self) -> tuple[Postings, np.ndarray, np.ndarray]:
        """The inverted index, its bound levels, and the end offset of each level per word."""
        n_words = len(self._strings.vocabulary)
        postings = Postings(
            self._strings, np.bincount(self._profiles.flatten(), minlength=n_words)
        )
        levels = postings.levels()
        return postings, levels, postings.ends(np.arange(n_words)[:, None], levels)

    @cached_property
    def _bars(self) -> np.ndarray:
        """Per-topic cutoffs: the minimum sort key that beats the worst row kept from other tiles."""
        if "bar" not in self._searches.column_names:
            return np.zeros(len(self._searches), np.int64)
        overlap, inverted_row_ids = self._searches["bar"].flatten()
        row_ids = ~inverted_row_ids.fill_null(np.iinfo(np.int64).min).to_numpy()
        n_later = len(self.row_ids) - np.searchsorted(
            self.row_ids, row_ids, side="right"
        )
        return (
            overlap.fill_null(0).to_numpy().astype(np.int64) * len(self.row_ids)
            + n_later
        )

    def _sweep(self, profiles: pa.ListArray, string_ids: np.ndarray) -> np.ndarray:
        """Compute the topic-by-string overlap matrix.

        Strings must be sorted longest first, so all k-th words are added in one array operation.
        """
        lengths = self._strings.lengths[string_ids]
        starts = self._strings.starts[string_ids]
        word_ids = self._strings.words
        shape = (len(self._strings.vocabulary), len(profiles))
        has_word = np.zeros(shape, np.min_scalar_type(lengths[0]))
        has_word[
            profiles.flatten().to_numpy(), profiles.value_parent_indices().to_numpy()
        ] = 1

        overlap = np.zeros((len(string_ids), len(profiles)), has_word.dtype)
        n_longer_than = len(string_ids) - np.cumsum(np.bincount(lengths))[:-1]
        for k, n_active in enumerate(n_longer_than[:_SWEEP_WORDS]):
            overlap[:n_active] += has_word.take(word_ids[starts[:n_active] + k], axis=0)
        for i in np.flatnonzero(lengths > _SWEEP_WORDS):
            tail_ids = word_ids[starts[i] + _SWEEP_WORDS : starts[i] + lengths[i]]
            overlap[i] += has_word.take(tail_ids, axis=0).sum(
                axis=0, dtype=has_word.dtype
            )
        return np.ascontiguousarray(overlap.T)


def _profiles(
    lines: pa.Table, topics: pa.ChunkedArray, words: pa.Array
) -> pa.ListArray:
    """Encode each topic's words as indices into `words`, dropping out-of-vocabulary words."""
    topic_idx = pc.index_in(lines["topic"], topics.combine_chunks()).to_numpy()
    order = np.argsort(topic_idx, kind="stable")
    word_lists = pc.split_pattern(lines["words"].take(order).combine_chunks(), " ")
    word_ids = pc.index_in(word_lists.flatten(), words)
    n_known = np.append(
        0, np.cumsum(word_ids.is_valid().to_numpy(zero_copy_only=False))
    )
    topic_starts = np.searchsorted(topic_idx[order], np.arange(len(topics) + 1))
    offsets = n_known[word_lists.offsets.to_numpy()[topic_starts]]
    return pa.ListArray.from_arrays(offsets, word_ids.drop_null())


def _distinct_difference(values: np.ndarray, excluded: np.ndarray) -> np.ndarray:
    """Return the distinct values that are not in `excluded`, using a single sort."""
    tagged = np.sort(np.concatenate([[-2], excluded * 2, values * 2 + 1]))
    return tagged[1:][(tagged[1:] - tagged[:-1] > 1) & (tagged[1:] & 1 == 1)] >> 1


def _top_k_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the `count` largest values, in arbitrary order."""
    if count >= len(values):
        return np.arange(len(values))
    return np.argpartition(-values, count)[:count]
