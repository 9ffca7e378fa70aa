"""An inverted index of category strings, with an upper bound on overlap in each posting.

For any ordering of a string's words, if the first word shared with a topic is the k-th from the
end, the overlap is at most k. Each posting stores that k as its *bound*, so a search for overlaps
of at least b only reads postings with a bound of at least b. Sorting words used by few topics
first puts the high bounds in posting lists that few searches read. This is the prefix filter of
Chaudhuri, Ganti and Kaushik (2006), applied to all thresholds at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicmood.kernels.arrays import make_group_table, concat_ranges, find_runs

# Wildcard included in every topic and, with bound 0, every tile. Never equals a cleaned word.
ANY_ROW = "*"
# Approximate growth factor in the number of postings between consecutive `levels`.
LEVEL_GROWTH = 3


class CategoryStrings:
    """The distinct `categories` strings of a table, indexed in order of first occurrence."""

    def __init__(self, rows: pa.Table) -> None:
        encoded_strings = rows["categories"].combine_chunks().dictionary_encode()
        word_lists = pc.split_pattern(encoded_strings.dictionary, " ")
        encoded_words = word_lists.flatten().dictionary_encode()
        self.of_row = encoded_strings.indices.to_numpy()
        self.vocabulary = encoded_words.dictionary
        # The words of all strings, flattened and stored as vocabulary indices.
        self.words = encoded_words.indices.to_numpy()
        self.starts = word_lists.offsets.to_numpy()[:-1].astype(np.int64)
        self.lengths = word_lists.value_lengths().to_numpy().astype(np.int64)

    def __len__(self) -> int:
        return len(self.lengths)

    def overlaps(self, string_ids: np.ndarray, has_word: np.ndarray) -> np.ndarray:
        """Count the words of each given string that are set in the `has_word` mask."""
        lengths = self.lengths[string_ids]
        matches = has_word.take(
            self.words.take(concat_ranges(self.starts[string_ids], lengths))
        )
        return np.add.reduceat(matches, np.cumsum(lengths) - lengths, dtype=np.int64)


class Postings:
    """One posting per distinct word of each `string`, sorted by word, descending `bound`, string.

    Within a string, words are ordered by `query_freq`, then by their frequency across all strings.
    """

    def __init__(self, strings: CategoryStrings, query_freq: np.ndarray) -> None:
        word_order = np.lexsort([np.bincount(strings.words), query_freq])
        parent_ids = np.repeat(np.arange(len(strings)), strings.lengths)
        sorted_pairs = np.sort(
            parent_ids * len(word_order) + np.argsort(word_order)[strings.words]
        )
        run_starts, _ = find_runs(sorted_pairs)
        string_ids = parent_ids[run_starts]
        bounds = (strings.starts + strings.lengths)[string_ids] - run_starts

        self._span = int(strings.lengths.max()) + 1
        keys = self._key(word_order[sorted_pairs[run_starts] % len(word_order)], bounds)
        order = np.argsort(keys, kind="stable")
        self.string = string_ids[order]
        self.bound = bounds[order]
        # Lookups use only the distinct (word, bound) keys, which are few enough to stay in cache.
        run_starts, _ = find_runs(keys[order])
        self._keys = keys[order[run_starts]]
        self._firsts = np.append(run_starts, len(keys))

    def levels(self) -> np.ndarray:
        """Return descending bounds, from the maximum + 1 to 1, covering ever more postings."""
        cum_counts = np.cumsum(np.bincount(self.bound)[:0:-1])
        run_starts, _ = find_runs(np.ceil(np.log(cum_counts) / np.log(LEVEL_GROWTH)))
        return np.append(self._span - run_starts, 1)

    def starts(self, word_ids: np.ndarray) -> np.ndarray:
        return self.ends(word_ids, self._span)

    def ends(self, word_ids: np.ndarray, min_bound: np.ndarray | int) -> np.ndarray:
        """Return the end offset of each word's postings with a bound of at least `min_bound`."""
        keys = self._key(word_ids, np.minimum(min_bound, self._span))
        return self._firsts[np.searchsorted(self._keys, keys, side="right")]

    def _key(self, word_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return (word_ids + 1) * self._span - bounds


def best_postings(rows: pa.Table) -> pa.Table | None:
    """Return the maximum `bound` and the first row that has it, per `label`, `tile` and `word`.

    Partial results can be merged by keeping the highest bound, breaking ties by lowest `row_id`.
    """
    rows = rows.sort_by([(name, "ascending") for name in ("tile", "label", "row_id")])
    starts, _ = find_runs(rows["tile"].to_numpy(), rows["label"].to_numpy())
    tiles = map(rows.slice, starts, np.diff(starts, append=len(rows)))
    return pa.concat_tables(map(_compute_tile_bounds, tiles)) if len(rows) else None


def _compute_tile_bounds(rows: pa.Table) -> pa.Table:
    strings = CategoryStrings(rows)
    postings = Postings(strings, np.zeros(len(strings.vocabulary)))
    top_idx = postings.starts(np.arange(len(strings.vocabulary)))
    _, first_rows = np.unique(strings.of_row, return_index=True)
    return make_group_table(
        rows,
        ["label", "tile"],
        word=pa.concat_arrays(
            [strings.vocabulary, pa.array([ANY_ROW], strings.vocabulary.type)]
        ),
        bound=np.append(postings.bound[top_idx], 0),
        row_id=rows["row_id"].take(np.append(first_rows[postings.string[top_idx]], 0)),
    )
