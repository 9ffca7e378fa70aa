from collections import Counter

import pytest

from tests.compare import assert_same_rows
from topicmood.operators.lookup import (
    LookupTable,
    bloom_filter_by_id,
    deduplicate_hot_keys,
)
from topicmood.operators.parts import PartitionedGroups
from topicmood.plans import borrowing


@pytest.fixture(scope="module")
def rows(spark):
    topic_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 40) END AS topic"
    return spark.range(1200).selectExpr("id", topic_expr, "int(id % 3 + 1) AS fold")


@pytest.fixture(scope="module")
def facts(spark):
    return spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("3", 3), ("unused", 4)], ["topic", "n"]
    )


def test_small_table_reports_size_and_is_broadcast(rows, facts, capsys):
    lookup = LookupTable(facts, ["topic"])
    lookup.join(rows).explain()
    assert lookup.n_rows == 4 and lookup.n_bytes > 0
    assert "BroadcastHashJoin" in capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_table_uses_salted_join(rows, facts, how, no_broadcasts, capsys):
    joined_df = LookupTable(facts, ["topic"]).join(rows, how, spread_by=["id"])
    joined_df.explain()
    assert "SortMergeJoin [topic#" in capsys.readouterr().out
    assert_same_rows(joined_df, rows.join(facts, "topic", how))


def test_null_keys_are_distributed_across_partitions(
    spark, facts, no_broadcasts, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    null_keys_df = spark.range(1200).selectExpr(
        "id", "if(id < 0, 'hot', NULL) AS topic"
    )
    joined_df = LookupTable(facts, ["topic"]).join(
        null_keys_df, "left", spread_by=["id"]
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.selectExpr("spark_partition_id()", "n").collect()
    )
    assert partition_sizes.total() == 1200 and max(partition_sizes.values()) < 400


@pytest.mark.parametrize("report", [borrowing.fold_splits, borrowing.topic_categories])
def test_salting_preserves_column_pruning(
    spark, sample_dir, report, no_broadcasts, capsys
):
    report(spark, sample_dir).explain("formatted")
    scans = [
        line for line in capsys.readouterr().out.splitlines() if "ReadSchema" in line
    ]
    assert scans and not any("text:" in scan or "concepts:" in scan for scan in scans)


def test_only_hot_keys_are_deduplicated(spark, no_broadcasts):
    skewed_df = spark.range(1200).selectExpr(
        "'t' AS topic", "if(id < 6, id div 2, 9) AS id"
    )
    deduplicated_df = deduplicate_hot_keys(skewed_df, ["id"]).select("topic", "id")
    assert_same_rows(deduplicated_df, [("t", n) for n in (0, 0, 1, 1, 2, 2, 9)])


def test_only_large_groups_are_split_and_models_are_replicated_per_part(
    rows, facts, small_parts
):
    parts = PartitionedGroups.of(rows.filter("topic IS NOT NULL"), folds=3)
    sizes = parts.rows.groupBy(parts.key).count().collect()
    assert max(size["count"] for size in sizes) < 80
    assert {size.topic for size in sizes if size.part > 0} == {"hot"}
    assert parts.rows.filter("part > 0 AND part_fold != fold").count() == 0

    replicated_df = parts.copy_to_parts(facts).filter("n IN (1, 3)").select(parts.key)
    assert_same_rows(
        replicated_df, [size[:3] for size in sizes if size.topic in ("hot", "3")]
    )


def test_null_topic_group_is_split(rows, small_parts):
    parts = PartitionedGroups.of(rows.selectExpr("id", "string(NULL) AS topic"))
    sizes = [size["count"] for size in parts.rows.groupBy(parts.key).count().collect()]
    assert sum(sizes) == 1200 and max(sizes) < 80


def test_group_with_few_long_rows_is_split(spark, small_parts):
    long_text_df = spark.range(40).selectExpr(
        "id", "'t' AS topic", "repeat('word ', 2000) AS text"
    )
    assert PartitionedGroups.of(long_text_df).rows.select("part").distinct().count() > 2


@pytest.mark.parametrize("id_of", ["id - 2000", "shiftleft(id, 33)", "xxhash64(id)"])
@pytest.mark.parametrize(("n_words", "most_kept"), [(2**20, 101), (16, 600)])
def test_bloom_filter_keeps_matches_with_few_false_positives(
    spark, monkeypatch, id_of, n_words, most_kept
):
    monkeypatch.setattr("topicmood.operators.lookup.FILTER_WORDS", n_words)
    all_ids_df, target_ids_df = (
        spark.range(0, 4000, step).selectExpr(f"{id_of} AS n") for step in (1, 40)
    )
    filtered_rows = bloom_filter_by_id(all_ids_df, target_ids_df, "n").collect()
    assert (
        set(target_ids_df.collect()) <= set(filtered_rows)
        and len(filtered_rows) <= most_kept
    )
