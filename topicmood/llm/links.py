"""Tiled pairwise comparison within groups of any size, and connected components of the edges found."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmood.llm.tasks import Batches, Columns, map_batches
from topicmood.operators.lookup import LookupTable
from topicmood.runtime import ScratchSpace

# Maximum number of edges resolved in a single task. Larger graphs are contracted until they fit.
TASK_LINKS = 2**20


def with_tiles(
    members: DataFrame,
    member: str,
    load: Column,
    block_load: int,
    is_settled: str = "false",
) -> DataFrame:
    """Assign the members of each `group` to tiles, so that every pair is compared in exactly one.

    Each group is split into blocks with a total `load` of about `block_load`. A tile, identified by
    `shard`, is either one block (`side` 0) or a pair of blocks (`side` -1 and 1). Most groups fit
    in a single tile. Members that satisfy the SQL condition `is_settled` only need to be compared
    with unsettled members, so a very large group is cheap if few of its members are unsettled.
    """

    def count_blocks(condition: Column) -> Column:
        n_needed = F.ceil(F.sum(F.when(condition, load).otherwise(0)) / block_load)
        return F.least(n_needed, F.count_if(condition))

    group_sizes = members.groupBy("group").agg(
        F.sum(load).alias("load"),
        count_blocks(~F.expr(is_settled)).alias("n_open"),
        count_blocks(F.expr(is_settled)).alias("n_settled"),
    )
    large_groups = LookupTable(
        group_sizes.filter(F.col("load") > block_load).drop("load"), ["group"]
    )
    hash_sql = f"xxhash64({member})"
    block_sql = f"if({is_settled}, n_open + pmod({hash_sql}, n_settled), pmod({hash_sql}, n_open))"
    n_partners_sql = f"greatest(if({is_settled}, n_open, n_open + n_settled), 1)"
    replicated = large_groups.join(members, "left", spread_by=[member]).selectExpr(
        "*",
        f"coalesce({block_sql}, 0) AS block",
        f"explode(sequence(0, {n_partners_sql} - 1)) AS partner",
    )
    return replicated.selectExpr(
        *members.columns,
        "xxhash64(group, least(block, partner), greatest(block, partner)) AS shard",
        "int(sign(block - partner)) AS side",
    )


def read_tile(
    batches: Batches,
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's rows, its left and right row indices, and a mask of the pairs to compare."""
    tile = pa.concat_batches(batches)
    side = tile["side"].to_numpy()
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    return tile, left, right, (left[:, None] < right) | (side[0] != 0)


def label_components(n_nodes: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component.

    Nodes are numbered from 0, and `one` and `other` hold the endpoints of each edge.
    """
    roots = np.arange(n_nodes)
    while len(one):
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        one, other = roots[one], roots[other]
        one, other = one[one != other], other[one != other]
    return roots


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each `node` with its `component`, the smallest node id in its connected component.

    `edges` must be materialised and have the columns `one` and `other`. Each contraction round
    merges a node into whichever of itself and its neighbours comes first in a random order. The
    edge count shrinks by a constant factor per round, even for a path graph.
    """
    return _contract_components(edges.select("one", "other"), scratch, depth=0)


def _contract_components(
    edges: DataFrame, scratch: ScratchSpace, depth: int
) -> DataFrame:
    if edges.count() <= TASK_LINKS:
        schema = "node bigint, component bigint"
        return scratch.stash(
            map_batches(edges.coalesce(1), _resolve_local_components, schema)
        )

    neighbours = edges.selectExpr(
        "stack(4, one, other, other, one, one, one, other, other) (node, near)"
    )
    min_hash_neighbour = F.min_by("near", F.xxhash64("near", F.lit(depth)))
    hubs = scratch.stash(
        neighbours.groupBy("node").agg(min_hash_neighbour.alias("hub"))
    )
    for endpoint, opposite in (("one", "other"), ("other", "one")):
        joined = LookupTable(hubs.withColumnRenamed("node", endpoint), [endpoint]).join(
            edges, spread_by=[opposite]
        )
        edges = joined.select(F.col("hub").alias(endpoint), opposite)
    edges = edges.selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    )
    hub_components = _contract_components(
        scratch.stash(edges.filter("one != other").distinct()), scratch, depth + 1
    )

    labelled = LookupTable(
        hub_components.withColumnRenamed("node", "hub"), ["hub"]
    ).join(hubs, "left", ["node"])
    labelled = labelled.selectExpr("node", "coalesce(component, hub) AS top")
    min_nodes = LookupTable(
        labelled.groupBy("top").agg(F.min("node").alias("component")), ["top"]
    )
    return scratch.stash(min_nodes.join(labelled, spread_by=["node"]).drop("top"))


def _resolve_local_components(batches: Batches) -> Iterator[Columns]:
    endpoints = [
        np.stack([batch["one"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = label_components(len(nodes), *node_indices.reshape(2, -1))
        yield {"node": nodes, "component": nodes[roots]}
