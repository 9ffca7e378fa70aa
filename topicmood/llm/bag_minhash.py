"""BagMinHash signatures (Ertl, 2018) over the word shingles of a batch of texts.

Weights are counts, so they map to the discrete levels 1, 2, 3 and so on. Each (shingle, level) pair
has its own Poisson process, whose points are assigned to random signature components. A bag
includes each shingle's levels up to its count, and each component stores the earliest point from
those levels. The probability that two bags match in a component is then exactly their weighted
Jaccard similarity.

There are two optimizations. Levels are grouped into octaves (power-of-two ranges) that share one
process, and random bits select each point's level, so a count of n needs only log n processes.
Points are also generated in time order, so a process stops once it can't affect the signature.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicmood.kernels.arrays import concat_ranges, find_runs
from topicmood.llm.words import (
    GOLDEN_RATIO_64,
    PhraseHasher,
    TokenizedTexts,
    counts_to_bounds,
    mix64,
    counts_to_group_ids,
)

# Approximate number of points sampled per vectorized step once few processes remain active.
_STEP_POINTS = 2**15


@dataclass(frozen=True)
class ShingleBags:
    """Each text's distinct `shingles` and their `counts`. `owners` holds each entry's text index."""

    shingles: np.ndarray
    counts: np.ndarray
    owners: np.ndarray
    # The total shingle count of each bag.
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleBags:
        """Build case-insensitive shingle bags. A text that is too short or empty is one shingle."""
        words = TokenizedTexts.of(pc.utf8_lower(texts))
        weights = np.maximum(words.counts - shingle_size + 1, 1)
        bag_ids = counts_to_group_ids(weights)
        lengths = np.minimum(words.counts, shingle_size)[bag_ids]
        shingles = PhraseHasher(words.fingerprints()).at(
            concat_ranges(words.bounds[:-1], weights), lengths
        )
        for bag in np.split(shingles, np.cumsum(weights)[:-1]):
            bag.sort()
        starts, _ = find_runs(bag_ids, shingles)
        return cls(
            shingles[starts],
            np.diff(starts, append=len(bag_ids)),
            bag_ids[starts],
            weights,
        )

    def elements(self) -> np.ndarray:
        """Expand the bags into concatenated sets, with a distinct element per shingle occurrence."""
        occurrences = concat_ranges(np.zeros_like(self.counts), self.counts).view(
            np.uint64
        )
        return np.repeat(self.shingles, self.counts) + occurrences * GOLDEN_RATIO_64

    def digests(self) -> np.ndarray:
        """Return a 128-bit hash of each bag. Equal bags have equal hashes."""
        elements = self.elements()
        starts = counts_to_bounds(self.weights)[:-1]
        return np.stack(
            [np.add.reduceat(hashes, starts) for hashes in (elements, mix64(elements))],
            1,
        )

    def signatures(self, size: int) -> np.ndarray:
        """Return a row of `size` components per bag, each a 16-bit hash of its earliest point."""
        min_times = np.full((len(self.weights), size), np.inf)
        hashes = np.zeros(min_times.shape, np.uint16)
        # Most bags fill every component within this limit. The rest retry with the limit doubled.
        time_limits = size * (np.log(size) + 3) / self.weights
        while (is_incomplete := np.isinf(min_times).any(axis=1)).any():
            self._run(
                np.flatnonzero(is_incomplete[self.owners]),
                time_limits,
                min_times,
                hashes,
            )
            time_limits = 2 * time_limits
        return hashes

    def _run(
        self,
        shingle_indices: np.ndarray,
        time_limits: np.ndarray,
        min_times: np.ndarray,
        hashes: np.ndarray,
    ) -> None:
        """Update `min_times` and `hashes` with the shingles' points before each bag's time limit."""
        size = min_times.shape[1]
        min_times = min_times.ravel()
        hashes = hashes.ravel()
        # Octave 0 is level 1, and octave k covers the 2^(k-1) levels above level 2^(k-1).
        n_octaves = np.frexp(self.counts[shingle_indices] - 1)[1] + 1
        octaves = concat_ranges(np.zeros(len(shingle_indices), np.int64), n_octaves)
        entries = np.repeat(shingle_indices, n_octaves)
        base_levels = 1 << octaves >> 1
        rng_state = mix64(self.shingles[entries] + octaves.view(np.uint64))
        elapsed = np.zeros(len(entries))

        while len(entries):
            n_points = min(max(_STEP_POINTS // len(entries), 1), size)
            bag_ids = self.owners[entries]
            n_levels = np.maximum(base_levels, 1)
            rng_states = (
                rng_state
                + np.arange(1, n_points + 1, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
            )
            random_bits = mix64(rng_states)
            uniform = ((random_bits >> np.uint64(11)).view(np.int64) + 0.5) * 2.0**-53
            interarrivals = np.log(uniform) / -n_levels
            arrivals = elapsed + (
                np.cumsum(interarrivals, axis=0) if n_points > 1 else interarrivals
            )
            is_within_limit = arrivals < time_limits[bag_ids]

            point_indices = np.flatnonzero(is_within_limit)
            process_ids = point_indices % len(entries)
            point_times = arrivals.ravel()[point_indices]
            point_bits = mix64(random_bits.ravel()[point_indices]).view(np.int64)
            levels = (
                base_levels[process_ids] + (point_bits & n_levels[process_ids] - 1) + 1
            )
            point_times[levels > self.counts[entries[process_ids]]] = np.inf
            slots = bag_ids[process_ids] * size + (
                (point_bits >> 32 & 0xFFFF) * size >> 16
            )
            np.minimum.at(min_times, slots, point_times)
            earliest = np.flatnonzero(min_times[slots] == point_times)
            hashes[slots[earliest]] = point_bits[earliest] >> 48 & 0xFFFF

            active = np.flatnonzero(is_within_limit[-1])
            entries = entries[active]
            base_levels = base_levels[active]
            rng_state = rng_states[-1, active]
            elapsed = arrivals[-1, active]
