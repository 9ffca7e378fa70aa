import random
from collections import defaultdict

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, make_random_text, table
from topicmood.llm import sharding
from topicmood.llm.sharding import (
    ROW_OVERHEAD_BYTES,
    assign_shards,
    partition_by_differencing,
    write_shards,
)


def reference_differencing_loads(sizes, n_shards):
    """Return sorted shard loads from naive Karmarkar-Karp, merging the two largest spreads at each step."""
    partitions = [[size] + [0] * (n_shards - 1) for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: max(loads) - min(loads))
        ascending, descending = sorted(partitions.pop()), sorted(
            partitions.pop(), reverse=True
        )
        partitions.append([a + b for a, b in zip(ascending, descending)])
    return sorted(partitions[0])


def greedy_largest_first_loads(sizes, n_shards):
    loads = np.zeros(n_shards, int)
    for size in sorted(sizes, reverse=True):
        loads[loads.argmin()] += size
    return loads


def validate_and_get_shard_loads(assigned_df, rows, n_shards):
    """Assert that no rows are lost, no groups are split and slots are contiguous; return bytes per shard."""
    actual = assigned_df.collect()
    assert_same_rows([(row.doc_id, row.text) for row in actual], rows)
    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for row in actual:
        assert row.size == len((row.text or "").encode()) + ROW_OVERHEAD_BYTES
        shards_by_text[row.text or ""].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
    assert all(len(shards) == 1 for shards in shards_by_text.values()) and set(
        slots_by_shard
    ) <= {*range(n_shards)}
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return np.bincount(
        [r.shard for r in actual], [r.size for r in actual], n_shards
    ).astype(int)


def make_rows_with_sizes(sizes):
    return [(n, str(n).ljust(size, "x")) for n, size in enumerate(sizes)]


def test_differencing_beats_greedy_on_textbook_example():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(partition_by_differencing(sizes, [0, 0]), sizes)) == [
        14,
        16,
    ]
    assert sorted(greedy_largest_first_loads(sizes, 2)) == [13, 17]


@pytest.mark.parametrize(
    ("n_groups", "n_shards"), [(1, 1), (9, 1), (3, 7), (60, 2), (200, 40)]
)
def test_loads_match_reference_differencing(n_groups, n_shards):
    sizes = random.Random(n_groups).sample(range(1, 10**15), n_groups)
    shards = partition_by_differencing(sizes, [0] * n_shards)
    loads = [sum(np.array(sizes)[shards == shard]) for shard in range(n_shards)]
    assert sorted(loads) == reference_differencing_loads(sizes, n_shards)


def test_differencing_compensates_for_initial_loads():
    assert partition_by_differencing([5, 3, 2], [7, 10, 5, 8]).tolist() == [2, 0, 3]


def test_single_bucket_table_matches_reference_differencing(spark):
    sizes = random.Random(1).sample(range(10, 100_000), 30)
    loads = validate_and_get_shard_loads(
        assign_shards(table(spark, make_rows_with_sizes(sizes)), 4),
        make_rows_with_sizes(sizes),
        4,
    )
    assert sorted(loads) == reference_differencing_loads(
        [size + ROW_OVERHEAD_BYTES for size in sizes], 4
    )


def test_balances_skewed_groups_across_many_buckets(spark, monkeypatch, short_runs):
    monkeypatch.setattr(sharding, "GROUPS_PER_SHARD", 16)
    rng = random.Random(2)
    rows = make_rows_with_sizes([int(rng.lognormvariate(4, 1.6)) for _ in range(4000)])
    rows += [(10_000 + n, "a text with many copies, " * 4) for n in range(1500)]
    assigned_df = assign_shards(table(spark, rows), 5)
    loads = validate_and_get_shard_loads(assigned_df, rows, 5)
    assert np.ptp(loads) <= ROW_OVERHEAD_BYTES
    reordered_df = assign_shards(table(spark, rows[::-1]).repartition(7), 5)
    assert_same_rows(reordered_df, assigned_df)


def test_equal_sized_rows_balance_to_within_one_row(spark, monkeypatch):
    monkeypatch.setattr(sharding, "GROUPS_PER_SHARD", 16)
    rows = make_rows_with_sizes([10] * 5003)
    assert (
        np.ptp(
            validate_and_get_shard_loads(assign_shards(table(spark, rows), 6), rows, 6)
        )
        == 26
    )


def test_oversized_group_gets_dedicated_shard(spark):
    rows = make_rows_with_sizes([20 + n % 50 for n in range(2000)])
    rows += [(10_000 + n, "the same " * 8) for n in range(1000)]
    *other_loads, max_load = sorted(
        validate_and_get_shard_loads(assign_shards(table(spark, rows), 8), rows, 8)
    )
    assert (
        max_load == 1000 * (72 + ROW_OVERHEAD_BYTES)
        and np.ptp(other_loads) <= 20 + ROW_OVERHEAD_BYTES
    )


def test_edge_case_rows_and_extra_columns_round_trip_through_parquet(spark, tmp_path):
    rows = [(1, make_random_text(1, 300_000)), *EDGE_CASE_ROWS]
    assigned_df = assign_shards(table(spark, rows), 40)
    assert np.count_nonzero(validate_and_get_shard_loads(assigned_df, rows, 40)) == 7
    assert {(row.group, row.document) for row in assigned_df.collect()} == {
        ("extra", "extra")
    }
    write_shards(assigned_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df.select(assigned_df.columns), assigned_df)


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert assign_shards(table(spark, []), 3).count() == 0
    with pytest.raises(ValueError, match="n_shards"):
        assign_shards(table(spark, []), 0)
