"""Cluster near-duplicate documents by their bags of word shingles.

Similarity is weighted Jaccard: the sum of the minimum counts over the sum of the maximum counts.

1. Identical bags are deduplicated, and each gets a BagMinHash signature, split into LSH bands.
2. Documents that match in a band share a bucket. Each is first verified against one representative
   of its buckets, which resolves a large cluster of near duplicates in linear time.
3. Buckets that still span several components are searched exhaustively, in tiles of bounded size:
   first by signature, then by exact overlap among the remaining candidates. Members of a bucket's
   largest component are not compared with each other.

Bucket sizes are not capped, and every edge is verified. A tile emits a spanning forest instead of
all pairs. The false negative rate is about 1 in 10,000 at the 0.8 threshold, and lower above it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmood.kernels.arrays import find_runs
from topicmood.llm.bag_minhash import ShingleBags
from topicmood.llm.links import (
    connected_components,
    label_components,
    read_tile,
    with_tiles,
)
from topicmood.llm.packets import to_binary_array, concat_binary
from topicmood.llm.sidecars import map_side_join
from topicmood.llm.tasks import (
    Batches,
    Columns,
    columns_of,
    map_shards,
    map_texts,
    compute_shard_count,
)
from topicmood.llm.words import counts_to_bounds, counts_to_group_ids
from topicmood.operators.lookup import LookupTable, salted_join
from topicmood.runtime import ScratchSpace, stash, union_all

# Target documents per tile block. Every `DOCUMENT_SHINGLES` shingles count as an extra document.
BLOCK_DOCUMENTS = 2**9
DOCUMENT_SHINGLES = 2**11
# Approximate number of candidate documents per task.
DOCUMENTS_PER_TASK = 2**12

# Number of shared shingles per matrix multiplication.
_MATMUL_CHUNK_SHINGLES = 2**12
_MARK_BYTES = 2


@dataclass(frozen=True)
class NearDuplicateDetector:
    """LSH near-duplicate detector, using signatures of `bands` times `band_size` hash values."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, not {self.threshold}"
            )

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return each distinct `doc_id` with its `component_id` (lowest connected id) and `kept`.

        Null and empty texts are duplicates of each other. Rows that share an id are treated as one
        document with the edges of all its texts, and `n_rows` counts them. A null id has no edges
        or component and is kept. Other columns are ignored, and empty input returns no rows. Long
        texts are compared on all their shingles.
        """
        texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
        row_counts = texts.groupBy("doc_id").agg(F.count("*").alias("n_rows"))
        with ScratchSpace(documents.sparkSession) as scratch:
            components = connected_components(
                self._links(texts.filter("doc_id IS NOT NULL"), scratch), scratch
            )
            return stash(
                row_counts.join(
                    components, F.col("doc_id") == F.col("node"), "left"
                ).selectExpr(
                    "doc_id",
                    "coalesce(component, doc_id) AS component_id",
                    "coalesce(component = doc_id, true) AS kept",
                    "n_rows",
                )
            )

    def drop(self, documents: DataFrame) -> DataFrame:
        """Deduplicate, keeping one row for each cluster's lowest id and all rows with a null id.

        Map-side joins avoid shuffling the texts. Only rows that share an id are shuffled, to select
        one of them.
        """
        duplicates = self.groups(documents).filter("NOT kept OR n_rows > 1")
        keep_flags = LookupTable(
            duplicates.select("doc_id", "kept"), ["doc_id"], repeats=F.count_if("kept")
        )
        rows = documents.selectExpr("doc_id", "struct(*) AS document")
        deduplicated = map_side_join(rows, keep_flags, "left_anti")
        if keep_flags.measures["repeats"]:
            id_window = Window.partitionBy("doc_id").orderBy(
                F.xxhash64(F.to_json("document"))
            )
            duplicate_id_rows = map_side_join(rows, keep_flags).filter("kept")
            numbered = duplicate_id_rows.withColumn("n", F.row_number().over(id_window))
            deduplicated = union_all([deduplicated, numbered.filter("n = 1")])
        return deduplicated.select("document.*")

    def _links(self, texts: DataFrame, scratch: ScratchSpace) -> DataFrame:
        schema = "doc_id bigint, digest binary, weight bigint, signature binary"
        sketches = scratch.stash(map_texts(texts, self._sketch, schema))
        min_aggs = [
            F.min(name).alias(name) for name in ("doc_id", "weight", "signature")
        ]
        distinct_sketches = scratch.stash(
            sketches.groupBy("digest").agg(*min_aggs, F.expr("count(*) AS n"))
        )
        canonical_ids = distinct_sketches.filter("n > 1").selectExpr(
            "digest", "doc_id AS one"
        )
        exact_edges = sketches.selectExpr("digest", "doc_id AS other")
        exact_edges = LookupTable(canonical_ids, ["digest"]).join(
            exact_edges, spread_by=["other"]
        )

        members = scratch.stash(self._bucket_members(distinct_sketches))
        candidates = LookupTable(members.select("doc_id").distinct(), ["doc_id"])
        schema = "doc_id bigint, elements binary"
        bags = scratch.stash(
            map_texts(candidates.join(texts), self._list_elements, schema)
        )
        n_tasks = compute_shard_count(
            texts.sparkSession, candidates.n_rows, DOCUMENTS_PER_TASK
        )

        def verify_tiles(tiles: DataFrame) -> DataFrame:
            tiles_with_bags = salted_join(
                scratch.stash(tiles), bags, ["doc_id"], spread_by=["shard"]
            )
            return scratch.stash(
                map_shards(
                    tiles_with_bags, n_tasks, self._verify, "one long, other long"
                )
            )

        representative_edges = verify_tiles(_representative_tiles(members))
        unresolved = _unresolved_bucket_members(
            members, connected_components(representative_edges, scratch)
        )
        signatures = distinct_sketches.select("doc_id", "weight", "signature")
        unresolved = scratch.stash(unresolved.join(signatures, "doc_id"))
        load = 1 + F.col("weight") / DOCUMENT_SHINGLES
        tiles = with_tiles(
            unresolved, "doc_id", load, BLOCK_DOCUMENTS, "component = largest"
        )
        candidate_tiles = map_shards(
            tiles, n_tasks, self._screen, "shard bigint, side int, doc_id bigint"
        )
        return union_all(
            [
                exact_edges.drop("digest"),
                representative_edges,
                verify_tiles(candidate_tiles),
            ]
        )

    def _bucket_members(self, sketches: DataFrame) -> DataFrame:
        """Return the members of each multi-document bucket (`group`), with `band` and `leader`."""
        band_bytes = self.band_size * _MARK_BYTES
        banded = sketches.withColumn(
            "band", F.expr(f"explode(sequence(0, {self.bands - 1}))")
        )
        bucket_expr = f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS group"
        members = banded.selectExpr("doc_id", "band", bucket_expr)
        buckets = members.groupBy("group").agg(
            F.expr("min(doc_id) leader"), F.expr("count(*) n")
        )
        return salted_join(
            members, buckets.filter("n > 1").drop("n"), ["group"], ["doc_id"]
        )

    def _sketch(self, batch: pa.RecordBatch) -> Columns:
        bags = ShingleBags.of(batch["text"], self.shingle_words)
        n_hashes = self.bands * self.band_size
        row_bounds = np.arange(len(batch) + 1)
        return {
            "doc_id": batch["doc_id"],
            "digest": to_binary_array(bags.digests(), 2 * row_bounds),
            "weight": bags.weights,
            "signature": to_binary_array(
                bags.signatures(n_hashes), n_hashes * row_bounds
            ),
        }

    def _list_elements(self, batch: pa.RecordBatch) -> Columns:
        bags = ShingleBags.of(batch["text"], self.shingle_words)
        elements = to_binary_array(bags.elements(), counts_to_bounds(bags.weights))
        return {"doc_id": batch["doc_id"], "elements": elements}

    def _screen(self, shard: int, batches: Batches) -> Iterator[Columns]:
        """Yield the tile's documents whose signature is similar to one in another component.

        A pair is only considered in the first band it shares. It passes if its estimated similarity
        is at most 4.5 standard errors below the threshold.
        """
        tile, left, right, is_pair = read_tile(batches)
        component = tile["component"].to_numpy()
        left_idx, right_idx = np.nonzero(
            is_pair & (component[left, None] != component[right])
        )
        left_idx = left[left_idx]
        right_idx = right[right_idx]
        signatures = (
            concat_binary(tile["signature"]).view(np.uint16).reshape(len(tile), -1)
        )
        n_hashes = signatures.shape[1]
        min_matches = n_hashes * self.threshold - 4.5 * np.sqrt(
            n_hashes * self.threshold * (1 - self.threshold)
        )
        earlier_bands = slice(tile["band"][0].as_py())

        is_candidate = np.zeros(len(tile), bool)
        for start in range(0, len(left_idx), 2**14):
            pairs = np.stack(
                [left_idx[start : start + 2**14], right_idx[start : start + 2**14]]
            )
            pairs = pairs[:, ~is_candidate[pairs].all(axis=0)]
            matches = signatures[pairs[0]] == signatures[pairs[1]]
            is_similar = np.count_nonzero(matches, axis=1) >= min_matches
            band_matches = matches[is_similar].reshape(-1, self.bands, self.band_size)[
                :, earlier_bands
            ]
            is_candidate[
                pairs[:, is_similar][:, ~band_matches.all(axis=2).any(axis=1)]
            ] = True
        if is_candidate.any():
            yield columns_of(tile.filter(is_candidate))

    def _verify(self, shard: int, batches: Batches) -> Iterator[Columns]:
        """Yield a spanning forest of the tile's pairs whose similarity meets the threshold."""
        tile, left, right, is_pair = read_tile(batches)
        weights = pc.binary_length(tile["elements"]).to_numpy() // 8
        intersections = _intersection_sizes(
            concat_binary(tile["elements"]).view(np.uint64), weights, left, right
        )
        similarity = intersections / (
            weights[left, None] + weights[right] - intersections
        )
        left_idx, right_idx = np.nonzero(is_pair & (similarity >= self.threshold))
        if len(left_idx):
            ids = tile["doc_id"].to_numpy()
            roots = ids[label_components(len(tile), left[left_idx], right[right_idx])]
            yield {"one": roots[roots != ids], "other": ids[roots != ids]}


def _representative_tiles(members: DataFrame) -> DataFrame:
    """Build a tile pairing each document with its most frequent bucket leader other than itself."""
    leader_counts = (
        members.filter("doc_id != leader").groupBy("doc_id", "leader").count()
    )
    pairs = leader_counts.groupBy("doc_id").agg(
        F.expr("max_by(leader, (count, ~leader)) AS leader")
    )
    return pairs.selectExpr(
        "doc_id AS shard", "stack(2, -1, leader, 1, doc_id) AS (side, doc_id)"
    )


def _unresolved_bucket_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets spanning multiple components, with each bucket's `largest`."""
    labeled = members.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labeled = labeled.selectExpr(
        "group", "band", "doc_id", "coalesce(component, doc_id) component"
    )
    sizes_by_bucket = labeled.groupBy("group", "component").count().groupBy("group")
    largest = F.expr("max_by(component, (count, component)) AS largest")
    bucket_stats = sizes_by_bucket.agg(largest, F.count("*").alias("n"))
    return LookupTable(bucket_stats.filter("n > 1").drop("n"), ["group"]).join(
        labeled, spread_by=["doc_id"]
    )


def _intersection_sizes(
    elements: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each `left` set with each `right` set."""
    order = np.argsort(elements)
    starts, run_ids = find_runs(elements[order])
    is_shared = np.diff(starts, append=len(order)) > 1
    shared_idx = np.flatnonzero(is_shared[run_ids])
    rows = counts_to_group_ids(sizes)[order[shared_idx]]
    columns = (np.cumsum(is_shared) - 1)[run_ids[shared_idx]]

    intersections = np.zeros((len(left), len(right)))
    n_columns = int(is_shared.sum())
    for offset in range(0, n_columns, _MATMUL_CHUNK_SHINGLES):
        chunk = slice(
            *np.searchsorted(columns, [offset, offset + _MATMUL_CHUNK_SHINGLES])
        )
        incidence = np.zeros(
            (len(sizes), min(n_columns - offset, _MATMUL_CHUNK_SHINGLES)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - offset] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections
