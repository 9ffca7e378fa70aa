"""Size-balanced sharding using the Karmarkar-Karp (1982) largest differencing method.

Identical texts form a *group*, which is never split. A *partial partition* assigns a subset of the
groups to shards, and its *spread* is its maximum shard load minus its minimum. Each group starts as
its own partial partition. Differencing repeatedly merges the two with the largest spread, pairing
the most loaded shards with the least loaded, until only one remains.

A task runs differencing on one bucket of groups at a time. Larger inputs are processed in three
phases so that, as in the sequential algorithm, the largest spreads are handled first and smaller
groups compensate for them:

1. The few groups that are too heavy to balance within a bucket are assigned recursively.
2. All buckets but one run in parallel, each starting from its share of the heavy groups' loads.
3. The last bucket starts from the actual loads and corrects the remaining imbalance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmood.llm.tasks import Batches, Columns, map_shards
from topicmood.operators.ordering import running_sums
from topicmood.runtime import ScratchSpace, stash, union_all

# Size of a row, excluding its text.
ROW_OVERHEAD_BYTES = 16
# Approximate number of groups per shard in each bucket.
GROUPS_PER_SHARD = 128
# A group is heavy if it exceeds this fraction of a bucket's average shard size.
HEAVY_SHARE = 1 / 4
# Maximum number of groups per task, across all the buckets it processes.
GROUPS_PER_TASK = 2**19
# Number of salt values (`lane`) used to number the duplicates of a text in parallel.
LANES = 2**16


def assign_shards(
    documents: DataFrame, n_shards: int, keep_text: bool = True
) -> DataFrame:
    """Add `size` in bytes, a zero-based `shard`, and a contiguous zero-based `slot` per shard.

    All rows and columns are preserved, except that existing columns with these names are replaced.
    Null text is treated as empty. Duplicate rows get the same shard but different slots, and
    `doc_id` may be null. A text or group of duplicates that exceeds the target shard size is not
    split, and the remaining shards are balanced among themselves. Ties are broken by text hash, so
    the result is independent of storage order. Empty input returns no rows. Texts are shuffled
    once, or not at all if `keep_text` is false.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be positive, not {n_shards}")
    df = documents.drop("size", "shard", "slot").selectExpr(
        "struct(*) AS document" if keep_text else "struct(* EXCEPT (text)) AS document",
        "doc_id",
        "xxhash64(coalesce(text, '')) AS group",
        f"pmod(xxhash64(doc_id), {LANES}) AS lane",
        f"coalesce(octet_length(text), 0) + {ROW_OVERHEAD_BYTES}L AS size",
    )
    keys = ["group", "lane"]
    size = F.sum("size").alias("size")
    with ScratchSpace(documents.sparkSession) as scratch:
        lanes = scratch.stash(df.groupBy(keys).agg(size, F.count("*").alias("n_rows")))
        assigned = _assign_groups(
            scratch.stash(lanes.groupBy("group").agg(size)), n_shards, scratch
        )
        lanes = lanes.drop("size").join(assigned.drop("size").hint("merge"), "group")
        cumulative = running_sums(lanes, ["shard"], keys, n_so_far=F.col("n_rows"))
        offsets = stash(
            cumulative.selectExpr(*keys, "shard", "n_so_far - n_rows AS first_slot")
        )
    slot = "first_slot + row_number() OVER (PARTITION BY group, lane ORDER BY doc_id) - 1 AS slot"
    return df.join(offsets.hint("merge"), keys).selectExpr(
        "document.*", "size", "shard", slot
    )


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write `assign_shards` output to a new folder, partitioned by `shard` and sorted by `slot`."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def partition_by_differencing(sizes: Sequence[int], loads: Sequence[int]) -> np.ndarray:
    """Return the shard index of each group, given the group `sizes` and initial shard `loads`.

    A partial partition lists its occupied shards as (load, root) pairs in descending load order.
    Merges are tracked in a union-find forest, where shards are numbered before groups and the lower
    index becomes the root.
    """
    n_shards = len(loads)
    parent = list(range(n_shards + len(sizes)))

    def make_entry(shards: list[tuple[int, int]]) -> tuple[int, list[tuple[int, int]]]:
        shards.sort(reverse=True)
        return (shards[-1][0] if len(shards) == n_shards else 0) - shards[0][0], shards

    heap = [make_entry([(size, node)]) for node, size in enumerate(sizes, n_shards)]
    heap.append(make_entry([(load, shard) for shard, load in enumerate(loads)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, part_a), (_, part_b) = heapq.heappop(heap), heapq.heappop(heap)
        # Pair each side's largest shards with the other's empty ones, and the rest in reverse order.
        n_empty_b = n_shards - len(part_b)
        n_empty_a = n_shards - len(part_a)
        merged = part_a[:n_empty_b] + part_b[:n_empty_a]
        for (load_a, root_a), (load_b, root_b) in zip(
            part_a[n_empty_b:], part_b[n_empty_a:][::-1]
        ):
            parent[root_a] = parent[root_b] = min(root_a, root_b)
            merged.append((load_a + load_b, parent[root_a]))
        heapq.heappush(heap, make_entry(merged))

    for node, parent_node in enumerate(parent):
        parent[node] = parent[parent_node]
    return np.array(parent[n_shards:], np.int64)


def _assign_groups(
    groups: DataFrame, n_shards: int, scratch: ScratchSpace
) -> DataFrame:
    """Assign a `shard` to each (`group`, `size`) row and materialize the result."""
    n_groups, total_bytes = groups.agg(F.count("*"), F.sum("size")).first()
    n_buckets = max(ceil(n_groups / (GROUPS_PER_SHARD * n_shards)), 1)
    n_cores = groups.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_buckets, max(n_cores, n_groups // GROUPS_PER_TASK))
    bucket = F.pmod(F.xxhash64("group"), F.lit(n_buckets))

    def assign_by_bucket(subset: DataFrame, loads: np.ndarray) -> DataFrame:
        kernel = partial(_partition_bucket, loads=loads)
        schema = "group bigint, size bigint, shard int"
        bucketed = subset.withColumn("shard", bucket)
        return scratch.stash(
            map_shards(bucketed, n_tasks, kernel, schema, order=["group"])
        )

    if n_buckets == 1:
        return assign_by_bucket(groups, np.zeros(n_shards, np.int64))
    is_heavy = F.col("size") > HEAVY_SHARE * total_bytes / (n_buckets * n_shards)
    assigned = _assign_groups(groups.filter(is_heavy), n_shards, scratch)
    shares = _shard_loads(assigned, n_shards) // n_buckets
    assigned = union_all(
        [assigned, assign_by_bucket(groups.filter(~is_heavy & (bucket > 0)), shares)]
    )
    last = assign_by_bucket(
        groups.filter(~is_heavy & (bucket == 0)), _shard_loads(assigned, n_shards)
    )
    return union_all([assigned, last])


def _shard_loads(assigned: DataFrame, n_shards: int) -> np.ndarray:
    loads = np.zeros(n_shards, np.int64)
    for shard, size in assigned.groupBy("shard").agg(F.sum("size")).collect():
        loads[shard] = size
    return loads


def _partition_bucket(
    bucket: int, batches: Batches, loads: np.ndarray
) -> Iterator[Columns]:
    groups = pa.concat_batches(batches)
    # Break ties in a different shard order per bucket, so residual imbalances don't accumulate.
    order = np.random.default_rng(bucket).permutation(len(loads))
    shards = order[
        partition_by_differencing(groups["size"].to_pylist(), loads[order].tolist())
    ]
    yield {"group": groups["group"], "size": groups["size"], "shard": shards}
