"""One shard of a trigram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

N-grams are stored in reverse order: the word, the previous word, then the word before that. They
are sharded by a hash of their last two words, so one traversal finds a token's longest known
context.

Smoothing interpolates each order with the next lower order:

    P(word | context) = (count(context, word) + m * P(word | shorter context)) / (count(context) + m)

As in Witten-Bell smoothing, the mass m grows with the number of distinct words that follow the
context. It is estimated from the context's expected count using Heaps' law, which needs only
unigram counts, so every probability can be computed within its own shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, is_dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from topicmood.kernels.arrays import find_runs
from topicmood.llm.elias_fano import EliasFano, PackedIntegers
from topicmood.llm.files import memory_map, publish
from topicmood.llm.packets import distinct, sort_with_indices
from topicmood.llm.words import counts_to_bounds

# Id for out-of-vocabulary words, also used as padding before a text's first context.
UNKNOWN_ID = 0
# Id of the end-of-text token, which is also the context of a text's first word.
END_ID = 1

# Probabilities are quantized to this many steps per power of ten.
QUANTIZATION_STEPS = 32
# A context with expected count n gives the lower-order model the mass FLOOR + SCALE * n ** POWER.
MASS_FLOOR, MASS_SCALE, MASS_POWER = 10, 8, 0.8

# Small enough for a batch's arrays to fit in the CPU cache.
_SEARCH_BATCH_SIZE = 2**14
# Number of most frequent words whose bands are in a lookup table; the rest use binary search.
_LOOKUP_TABLE_WORDS = 2**18


@dataclass(frozen=True)
class Unigrams:
    """Unigram counts as a step function of word ids, which are grouped into frequency bands."""

    first_ids: np.ndarray
    mean_counts: np.ndarray
    n_tokens: int
    n_words: int

    def bands(self, ids: np.ndarray) -> np.ndarray:
        """Return each word's frequency band as an index into `mean_counts`."""
        bands = self._frequent_bands.take(ids, mode="clip").astype(np.intp)
        rare_idx = np.flatnonzero(ids >= _LOOKUP_TABLE_WORDS)
        bands[rare_idx] = (
            np.searchsorted(self.first_ids, ids[rare_idx], side="right") - 1
        )
        return bands

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Return add-0.5 smoothed probabilities, treating all unknown words as one extra word."""
        return (counts + 0.5) / (self.n_tokens + 0.5 * (self.n_words + 1))

    def bigram_probability(
        self,
        word_bands: np.ndarray,
        prev_bands: np.ndarray,
        bigram_counts: np.ndarray | int,
    ) -> np.ndarray:
        """Return smoothed P(word | previous word) from the words' bands and their bigram count."""
        unigram_probs = self.probability(self.mean_counts)
        mass = _decode_mass(self.mean_counts**MASS_POWER)
        return (bigram_counts + mass[prev_bands] * unigram_probs[word_bands]) / (
            self.mean_counts + mass
        )[prev_bands]

    def pair_mass(
        self, first_bands: np.ndarray, second_bands: np.ndarray
    ) -> np.ndarray:
        """Return the mass that a two-word context in these bands gives to the bigram model."""
        count_powers = self.mean_counts**MASS_POWER
        return _decode_mass(
            count_powers[first_bands]
            * (count_powers / max(self.n_tokens, 1) ** MASS_POWER)[second_bands]
        )

    @cached_property
    def _frequent_bands(self) -> np.ndarray:
        sizes = np.diff(
            np.minimum(self.first_ids, _LOOKUP_TABLE_WORDS), append=_LOOKUP_TABLE_WORDS
        )
        return np.repeat(np.arange(len(sizes), dtype=np.int16), sizes)


@dataclass(frozen=True)
class TrieLevel:
    """The nodes at one trie depth. Parent p's children span `pointers[p]` to `pointers[p + 1]`.

    A child's label is its word id plus the last label of the preceding parents, so all labels form
    one monotonic sequence. The sequence starts with 0, which puts node i at index i + 1, and ends
    with a sentinel, so every real label has a successor.
    """

    pointers: EliasFano
    labels: EliasFano

    @classmethod
    def of(cls, parents: np.ndarray, n_parents: int, ids: np.ndarray) -> TrieLevel:
        """Build a level from nodes sorted by parent and then by id."""
        starts, _ = find_runs(parents)
        deltas = np.diff(ids, prepend=0)
        deltas[starts] = ids[starts]
        pointers = counts_to_bounds(np.bincount(parents, minlength=n_parents))
        return cls(
            EliasFano.of(pointers), EliasFano.of(counts_to_bounds(np.append(deltas, 1)))
        )

    def find(self, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return each parent's child with the given id, or -1 if absent or the parent is -1."""
        nodes = np.full(len(ids), -1)
        valid_idx = np.flatnonzero((parents >= 0) & (ids != UNKNOWN_ID))
        for start in range(0, len(valid_idx), _SEARCH_BATCH_SIZE):
            batch_idx = valid_idx[start : start + _SEARCH_BATCH_SIZE]
            run_starts, run_ids = find_runs(parents[batch_idx])
            start, end = self.pointers.with_next(parents[batch_idx[run_starts]])
            base, first_label = self.labels.with_next(start)
            targets = base[run_ids] + ids[batch_idx]
            first_label = first_label[run_ids]
            end = end[run_ids]
            # Most parents have a single child, so checking the first usually avoids a search.
            positions = start[run_ids] + 1
            is_match = targets == first_label
            search_idx = np.flatnonzero((targets > first_label) & (positions < end))
            positions[search_idx], is_match[search_idx] = self.labels.successor(
                targets[search_idx]
            )
            nodes[batch_idx] = np.where(
                is_match & (positions <= end), positions - 1, -1
            )
        return nodes


@dataclass(frozen=True)
class Trie:
    """A three-level trie with quantized log probabilities at the bigram and trigram nodes.

    A bigram's backoff weight, m / (count + m), is a factor in the next token's probability. That
    token may belong to another shard, so the weight is applied when scoring the bigram and omitted
    from the trigram values.
    """

    words: TrieLevel
    bigrams: TrieLevel
    trigrams: TrieLevel
    bigram_steps: PackedIntegers
    backoff_steps: PackedIntegers
    trigram_steps: PackedIntegers

    @classmethod
    def of(cls, unigrams: Unigrams, *ngram_columns: np.ndarray) -> Trie:
        """Build a trie from sorted, distinct trigrams: three id columns in trie order, then counts."""
        word_ids, prev_ids, prev2_ids, counts = ngram_columns
        bigram_starts, bigram_idx = find_runs(word_ids, prev_ids)
        word_ids = word_ids[bigram_starts]
        prev_ids = prev_ids[bigram_starts]
        bigram_counts = np.add.reduceat(counts, bigram_starts)
        word_starts, word_idx = find_runs(word_ids)
        word_bands = unigrams.bands(word_ids)
        prev_bands = unigrams.bands(prev_ids)
        bigram_probs = unigrams.bigram_probability(
            word_bands, prev_bands, bigram_counts
        )
        mass = unigrams.pair_mass(prev_bands, word_bands)
        backoff = np.where(word_ids == END_ID, 1, mass / (bigram_counts + mass))

        trigram_idx = np.flatnonzero(prev2_ids != UNKNOWN_ID)
        bigram_idx = bigram_idx[trigram_idx]
        prev2_ids = prev2_ids[trigram_idx]
        mass = unigrams.pair_mass(unigrams.bands(prev2_ids), prev_bands[bigram_idx])
        trigram_scores = bigram_probs[bigram_idx] + counts[trigram_idx] / mass
        return cls(
            TrieLevel.of(np.zeros(len(word_starts), int), 1, word_ids[word_starts]),
            TrieLevel.of(word_idx, len(word_starts), prev_ids),
            TrieLevel.of(bigram_idx, len(bigram_starts), prev2_ids),
            *(
                PackedIntegers.of(_quantize_log_probs(values))
                for values in (bigram_probs, backoff, trigram_scores)
            ),
        )

    @classmethod
    def open(cls, uri: str) -> Trie:
        """Memory-map a file written by `save`, without decoding or copying it."""
        columns = pa.ipc.open_file(memory_map(uri)).get_batch(0).columns
        arrays = (column.values.to_numpy() for column in columns)

        def read_packed() -> PackedIntegers:
            return PackedIntegers(next(arrays), next(arrays))

        def read_elias_fano() -> EliasFano:
            return EliasFano(
                next(arrays), read_packed(), next(arrays), next(arrays), next(arrays)
            )

        return cls(
            *(TrieLevel(read_elias_fano(), read_elias_fano()) for _ in range(3)),
            read_packed(),
            read_packed(),
            read_packed(),
        )

    def save(self, uri: str) -> int:
        """Write the arrays as list columns of a one-row Arrow file; return their size in bytes."""
        columns = [
            pa.LargeListArray.from_arrays([0, len(array)], array)
            for array in _iter_arrays(self)
        ]
        batch = pa.record_batch(columns, [str(i) for i in range(len(columns))])
        with publish(uri) as stream, pa.ipc.new_file(stream, batch.schema) as writer:
            writer.write(batch)
        return batch.nbytes

    def steps(
        self,
        unigrams: Unigrams,
        word_ids: np.ndarray,
        prev_ids: np.ndarray,
        prev2_ids: np.ndarray,
    ) -> np.ndarray:
        """Return each token's log probability contribution, in units of 1 / `QUANTIZATION_STEPS`.

        Each distinct word and bigram is looked up once, and each level is accessed in sorted order.
        """
        id_bits = unigrams.n_words.bit_length()
        unique_words, word_idx = distinct(word_ids)
        bigram_keys, order = sort_with_indices(word_idx << id_bits | prev_ids)
        starts, bigram_idx = find_runs(bigram_keys)
        bigram_keys = bigram_keys[starts]
        word_idx = bigram_keys >> id_bits
        prev_ids = bigram_keys & (1 << id_bits) - 1
        bigram_nodes = self.bigrams.find(
            self.words.find(np.zeros_like(unique_words), unique_words)[word_idx],
            prev_ids,
        )

        bigram_hits = np.flatnonzero(bigram_nodes >= 0)
        bands = unigrams.bands(unique_words)[word_idx], unigrams.bands(prev_ids)
        bigram_scores = _quantize_log_probs(unigrams.bigram_probability(*bands, 0))
        backoff = np.zeros_like(bigram_keys)
        bigram_scores[bigram_hits] = self.bigram_steps[bigram_nodes[bigram_hits]]
        backoff[bigram_hits] = self.backoff_steps[bigram_nodes[bigram_hits]]

        scores = bigram_scores[bigram_idx]
        trigram_nodes = self.trigrams.find(bigram_nodes[bigram_idx], prev2_ids[order])
        trigram_hits = np.flatnonzero(trigram_nodes >= 0)
        scores[trigram_hits] = self.trigram_steps[trigram_nodes[trigram_hits]]
        scores[order] = scores + backoff[bigram_idx]
        return scores


def _decode_mass(count_powers: np.ndarray) -> np.ndarray:
    """Return the smoothing mass, given a context's expected count raised to `MASS_POWER`."""
    return MASS_FLOOR + MASS_SCALE * count_powers


def _quantize_log_probs(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) * QUANTIZATION_STEPS).astype(np.int64)


def _iter_arrays(obj: object) -> Iterator[np.ndarray]:
    for field in vars(obj).values():
        yield from _iter_arrays(field) if is_dataclass(field) else [field]
