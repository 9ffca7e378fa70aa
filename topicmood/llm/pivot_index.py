"""Near-duplicate detection for embeddings using a pivot-permutation index.

Each vector's signature is its *permutation*: its nearest reference points, or *pivots*, ordered by
similarity. The vector is added to the inverted lists of the first few. Two vectors in the same list
are a candidate pair if their permutations share enough pivots, and a candidate becomes a link if
its double-precision cosine similarity meets the threshold (Amato and Savino, 2008; Tellez et al.,
2011).

Pivots are random, so the probability of finding a pair depends only on its angle, regardless of how
the data cluster. The index is calibrated to achieve `recall` on synthetic pairs exactly at the
threshold. The number of pivots scales with the table size to keep inverted lists short. Long lists
are split into tiles, and each tile emits link counts and a spanning forest instead of all pairs.

Embeddings often share a dominant direction, which would skew them all towards the same pivots. They
are therefore mean-centred first if a sample shows that this lowers the cost. Centring widens the
angles between vectors, and calibration accounts for that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import combinations
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmood.kernels.arrays import to_lists, to_matrix
from topicmood.llm.links import (
    connected_components,
    label_components,
    read_tile,
    with_tiles,
)
from topicmood.llm.tasks import (
    Batches,
    Columns,
    columns_of,
    map_batches,
    map_shards,
    compute_shard_count,
)
from topicmood.operators.grouped import extend_schema
from topicmood.operators.lookup import LookupTable
from topicmood.runtime import ScratchSpace, stash

# Target mean length of an inverted list, and the number of vectors per tile block.
VECTORS_PER_LIST = 2**8
BLOCK_VECTORS = 2**10
# Approximate number of inverted-list entries per task.
ENTRIES_PER_TASK = 2**15
# Maximum codebook size. A pivot is the sum of one point from each of a few codebooks.
CODEBOOK_POINTS = 2**13
MIN_PIVOTS = 2**8
# Bounds on the number of lists per vector assumed when sizing the pivot set. More pivots would
# shorten the lists further, but each vector would have to be replicated to more of them.
PLANNED_LISTS_PER_VECTOR = (8, 16)
# Maximum sample size for fitting the centre.
SAMPLE_VECTORS = 2**10
# Minimum cosine similarity that links must retain after centring, for all but a few vectors.
MIN_CENTRED_COSINE = 0.5

# Calibration vectors come in sets in which any two form a pair, giving more pairs for the same work.
_TRIAL_SETS = 2**9
_VECTORS_PER_SET = 4
MIN_DIMENSIONS = _VECTORS_PER_SET + 1
_SIGNATURE_BATCH_ROWS = 2**8
_IS_VALID_EMBEDDING = """exists(embedding, x -> x != 0)
                AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


@dataclass(frozen=True)
class PivotIndex:
    """Index parameters. Pivots come from a fixed seed, so each task regenerates them locally."""

    threshold: float
    dimensions: int
    n_pivots: int
    # Permutation length, indexed prefix length, and minimum shared pivots for a candidate pair.
    length: int = 32
    n_listed: int = 32
    min_shared: int = 1
    centre: tuple[float, ...] = ()

    @classmethod
    def fitted(
        cls, sample: np.ndarray, n_vectors: int, threshold: float, recall: float
    ) -> PivotIndex:
        """Return the centred or uncentred index, whichever is estimated cheaper from `sample`."""
        params = n_vectors, sample.shape[1], threshold, recall
        uncentred = cls.calibrated(*params)
        sample = np.unique(_l2_normalize(sample), axis=0)
        if len(sample) <= VECTORS_PER_LIST:
            return uncentred

        # Centring inside a dense cluster would separate its near duplicates, so shrink the centre
        # towards the origin as needed.
        for scale in np.linspace(1, 0, 11):
            centre = scale * sample.mean(axis=0)
            sq_distances = np.maximum(((sample - centre) ** 2).sum(axis=1), 1e-12)
            cosines = np.maximum(1 - (1 - threshold) / sq_distances, 0)
            if np.quantile(cosines, (1 - recall) / 4) >= min(
                MIN_CENTRED_COSINE, threshold
            ):
                break
        centred = replace(
            cls.calibrated(*params, cosines), centre=tuple(centre.tolist())
        )

        def estimate_cost(index: PivotIndex) -> float:
            prefixes = index.permutations(sample, index.codebooks())[
                :, : index.n_listed
            ]
            _, list_sizes = np.unique(prefixes, return_counts=True)
            n_comparisons = (
                n_vectors * (list_sizes @ (list_sizes - 1)) / len(sample) ** 2
            )
            return n_comparisons + index.n_listed * VECTORS_PER_LIST

        return min(uncentred, centred, key=estimate_cost)

    @classmethod
    def calibrated(
        cls,
        n_vectors: int,
        dimensions: int,
        threshold: float,
        recall: float,
        cosines: np.ndarray | None = None,
    ) -> PivotIndex:
        """Return the cheapest index that achieves `recall` on pairs exactly at `threshold`.

        `cosines`, if given, are the cosine similarities of such pairs after centring.
        """
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        dimensions = max(dimensions, MIN_DIMENSIONS)
        shape = (_TRIAL_SETS, dimensions, MIN_DIMENSIONS)
        base, *noise_axes = np.linalg.qr(
            np.random.default_rng(1).standard_normal(shape)
        ).Q.T
        quantiles = (np.arange(_TRIAL_SETS) + 0.5) / _TRIAL_SETS
        targets = np.quantile([threshold] if cosines is None else cosines, quantiles)
        trials = [
            (np.sqrt(targets) * base + np.sqrt(1 - targets) * axis).T
            for axis in noise_axes
        ]

        def build_index(count: int) -> PivotIndex:
            return cls(threshold, dimensions, max(count, MIN_PIVOTS))._finding(
                trials, recall
            )

        def estimate_cost(index: PivotIndex) -> float:
            return index.n_listed * (
                index.n_listed * n_vectors / index.n_pivots + VECTORS_PER_LIST
            )

        planned_lists, max_lists = PLANNED_LISTS_PER_VECTOR
        index = build_index(planned_lists * n_vectors // VECTORS_PER_LIST)
        while planned_lists < min(index.n_listed, max_lists):
            planned_lists = min(index.n_listed, max_lists)
            index = build_index(planned_lists * n_vectors // VECTORS_PER_LIST)
        # An extra codebook makes pivots more correlated, which can outweigh having more of them.
        return min(
            index,
            build_index(CODEBOOK_POINTS ** (index.n_books - 1)),
            key=estimate_cost,
        )

    @property
    def n_books(self) -> int:
        return ceil(log(self.n_pivots, CODEBOOK_POINTS))

    def _finding(self, trials: list[np.ndarray], recall: float) -> PivotIndex:
        """Return a copy tuned to achieve `recall` on pairs of corresponding rows in `trials`."""
        index, codebooks = self, self.codebooks()
        while True:
            signatures = [index.permutations(vectors, codebooks) for vectors in trials]
            left, right = map(np.vstack, zip(*combinations(signatures, 2)))
            pair_ids, *ranks = np.nonzero(left[:, :, None] == right[:, None, :])
            min_prefix_len = np.full(len(left), index.length + 1)
            np.minimum.at(min_prefix_len, pair_ids, np.maximum(*ranks) + 1)
            # Split the false-negative budget: 80% for the prefix cutoff, 20% for `min_shared`.
            n_listed = ceil(np.quantile(min_prefix_len, 1 - 0.8 * (1 - recall)))
            min_shared = np.quantile(
                np.bincount(pair_ids, minlength=len(left)), 0.2 * (1 - recall)
            )
            if n_listed <= index.length:
                return replace(
                    index, n_listed=n_listed, min_shared=max(int(min_shared), 1)
                )
            index = replace(index, length=2 * index.length)

    def codebooks(self) -> np.ndarray:
        shape = (
            self.n_books,
            ceil(self.n_pivots ** (1 / self.n_books)),
            self.dimensions,
        )
        points = np.random.default_rng(0).standard_normal(shape, np.float32)
        return points / np.linalg.norm(points, axis=2, keepdims=True)

    def permutations(self, vectors: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
        """Return the ids of each vector's nearest pivots by inner product, nearest first."""
        vectors = _l2_normalize(vectors) - self.centre if self.centre else vectors
        scores = np.zeros((len(vectors), 1), np.float32)
        pivots = np.zeros((len(vectors), 1), np.int64)
        for codebook in codebooks:
            products, nearest = _top_k(
                vectors.astype(np.float32) @ codebook.T, self.length
            )
            sums = (scores[:, :, None] + products[:, None, :]).reshape(len(vectors), -1)
            scores, top_idx = _top_k(sums, self.length)
            prev_idx, point_idx = np.divmod(top_idx, nearest.shape[1])
            pivots = np.take_along_axis(pivots, prev_idx, 1) * len(codebook)
            pivots += np.take_along_axis(nearest, point_idx, 1)
        return pivots

    def describe(self, batches: Batches) -> Iterator[Columns]:
        """Add a `permutation` column computed from each row's `embedding`."""
        codebooks = self.codebooks()
        for batch in batches:
            for start in range(0, len(batch), _SIGNATURE_BATCH_ROWS):
                chunk = batch.slice(start, _SIGNATURE_BATCH_ROWS)
                signatures = self.permutations(
                    _to_scaled_matrix(chunk["embedding"], self.dimensions), codebooks
                )
                yield {**columns_of(chunk), "permutation": to_lists(signatures)}

    def link(self, shard: int, batches: Batches) -> Iterator[Columns]:
        """Yield `n_links` and the local component root (`other`) per linked vector in a tile."""
        tile, left, right, is_pair = read_tile(batches)
        is_candidate = is_pair & self._are_candidates(tile, left, right)
        row_mask = is_candidate.any(axis=1)
        col_mask = is_candidate.any(axis=0)
        left = left[row_mask]
        right = right[col_mask]
        is_candidate = is_candidate[row_mask][:, col_mask]

        vectors = _to_scaled_matrix(tile["embedding"], self.dimensions)
        sq_norms = np.einsum("ij,ij->i", vectors, vectors)
        src, dst = np.nonzero(is_candidate)
        dot_products = (vectors[left] @ vectors[right].T)[src, dst]
        src, dst = left[src], right[dst]
        is_link = (
            dot_products / np.sqrt(sq_norms[src] * sq_norms[dst]) >= self.threshold
        )
        src, dst = src[is_link], dst[is_link]
        if len(src):
            ids = tile["vec_id"].to_numpy()
            n_copies = tile["n_copies"].to_numpy()
            n_links = np.bincount(
                np.append(src, dst), n_copies[np.append(dst, src)], len(ids)
            )
            linked = np.flatnonzero(n_links)
            roots = label_components(len(ids), src, dst)
            yield {
                "one": ids[linked],
                "other": ids[roots[linked]],
                "n_links": n_links[linked],
            }

    def _are_candidates(
        self, tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of candidate pairs, counting shared pivots with an indicator matrix.

        To avoid duplicates, a pair that appears in several inverted lists is a candidate only in
        the list with the lowest pivot id.
        """
        permutations = to_matrix(tile["permutation"], self.length)
        pivots, pivot_idx = np.unique(permutations, return_inverse=True)
        has_pivot = np.zeros((len(pivots), len(right)), np.min_scalar_type(self.length))
        has_pivot[pivot_idx[right], np.arange(len(right))[:, None]] = 1
        in_earlier_list = np.zeros(has_pivot.shape, bool)
        in_earlier_list[
            pivot_idx[right, : self.n_listed], np.arange(len(right))[:, None]
        ] = True
        in_earlier_list[pivots >= tile["pivot"][0].as_py()] = False

        n_shared = np.zeros((len(left), len(right)), has_pivot.dtype)
        is_duplicate_pair = np.zeros(n_shared.shape, bool)
        for rank, idx in enumerate(pivot_idx[left].T):
            n_shared += has_pivot[idx]
            if rank < self.n_listed:
                is_duplicate_pair |= in_earlier_list[idx]
        return (n_shared >= self.min_shared) & ~is_duplicate_pair


def deduplicate_embeddings(
    vectors: DataFrame, threshold: float = 0.9, recall: float = 0.98
) -> DataFrame:
    """Group near-duplicate embeddings and flag one to keep per group.

    Returns one row per distinct `vec_id` with `n_links`, `component_id` (the lowest id in its
    connected component) and `kept`.

    Identical vectors are always linked. Vectors that are null, empty or zero, or contain a null or
    non-finite element, are never linked, nor are two vectors of different lengths. For duplicate
    ids, the minimum `embedding` is used. A null id has no links or component and is kept. Other
    columns are ignored, and empty input returns no rows.
    """
    records = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").groupBy(
        "vec_id"
    )
    digest_parts = "xxhash64(embedding), '/', xxhash64(1, embedding)"
    digest = F.expr(
        f"if(vec_id IS NOT NULL AND {_IS_VALID_EMBEDDING}, concat({digest_parts}), NULL)"
    )
    with ScratchSpace(vectors.sparkSession) as scratch:
        records = records.agg(F.min("embedding").alias("embedding"))
        records = scratch.stash(records.withColumn("digest", digest))
        distinct = records.filter("digest IS NOT NULL").groupBy("digest")
        min_aggs = [F.min(name).alias(name) for name in ("vec_id", "embedding")]
        distinct = distinct.agg(*min_aggs, F.count("*").alias("n_copies"))

        valid = records.filter("digest IS NOT NULL")
        n_vectors, dimensions = valid.selectExpr(
            "count(*)", "max(size(embedding))"
        ).first()
        sample_table = (
            valid.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_VECTORS).toArrow()
        )
        dimensions = max(dimensions or 0, MIN_DIMENSIONS)
        sample = _to_scaled_matrix(
            sample_table["embedding"].combine_chunks(), dimensions
        )
        index = PivotIndex.fitted(sample, n_vectors, threshold, recall)
        schema = extend_schema(distinct, distinct.columns, "permutation array<bigint>")
        signatures = scratch.stash(map_batches(distinct, index.describe, schema))
        edges = scratch.stash(_search(signatures.drop("digest"), index, n_vectors))

        degrees = edges.groupBy(F.col("one").alias("node")).agg(
            F.expr("sum(n_links) AS n_links")
        )
        components = connected_components(edges, scratch).join(degrees, "node")
        clusters = signatures.join(
            components, F.col("vec_id") == F.col("node"), "left"
        ).selectExpr(
            "digest",
            "coalesce(n_links, 0) + n_copies - 1 AS n_links",
            "coalesce(component, vec_id) AS component",
        )
        assignments = LookupTable(clusters.filter("n_links > 0"), ["digest"]).join(
            records, "left", ["vec_id"]
        )
        return stash(
            assignments.selectExpr(
                "vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(component, vec_id) AS component_id",
                "coalesce(component = vec_id, true) AS kept",
            )
        )


def _search(signatures: DataFrame, index: PivotIndex, n_vectors: int) -> DataFrame:
    entries = signatures.withColumn(
        "pivot", F.explode(F.slice("permutation", 1, index.n_listed))
    )
    entries = entries.withColumn("group", F.xxhash64("pivot", F.size("embedding")))
    tiles = with_tiles(entries, "vec_id", F.lit(1), BLOCK_VECTORS)
    n_shards = compute_shard_count(
        signatures.sparkSession, n_vectors * index.n_listed, ENTRIES_PER_TASK
    )
    return map_shards(
        tiles, n_shards, index.link, "one bigint, other bigint, n_links bigint"
    )


def _top_k(values: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top `count` values in descending order, and their column indices."""
    indices = np.argpartition(-values, min(count, values.shape[1]) - 1, axis=1)[
        :, :count
    ]
    order = np.argsort(-np.take_along_axis(values, indices, 1), axis=1)
    indices = np.take_along_axis(indices, order, 1)
    return np.take_along_axis(values, indices, 1), indices


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _to_scaled_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """Return a zero-padded float64 matrix, each row scaled by a power of two to avoid overflow."""
    vectors = np.zeros((len(embeddings), dimensions))
    has_value = np.arange(dimensions) < embeddings.value_lengths().to_numpy()[:, None]
    vectors[has_value] = embeddings.flatten().to_numpy()
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
