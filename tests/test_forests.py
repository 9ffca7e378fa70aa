"""Test random forests against single trees and expected statistics. All texts are synthetic."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import messages, table
from topicmood.kernels.draws import (
    sample_feature_subsets,
    hash_with_seeds,
    sample_with_replacement,
)
from topicmood.kernels.splits import NO_FEATURE, NODES_PER_TREE
from topicmood.kernels.trees import TreeSpec, Settings, grow
from topicmood.operators import parts
from topicmood.operators.features import FeatureConfig
from topicmood.operators.forests import RandomForest
from topicmood.operators.training import TrainingSet
from topicmood.plans import scoring, scoring_sql
from topicmood.scales import BINARY, ORDINAL
from topicmood.sources.model_store import ModelStore

LABELS = [0, 1, 2, 3, 4, 4] * 30


@pytest.mark.parametrize(
    ("n_features", "size"), [(0, 0), (1, 1), (2, 2), (9, 3), (10, 4), (50, 8)]
)
def test_feature_subsets_have_sqrt_size_and_are_sampled_uniformly(n_features, size):
    feature_mask = sample_feature_subsets(
        hash_with_seeds(1, np.arange(20_000)), n_features
    )
    assert (feature_mask.sum(axis=1) == size).all()
    assert feature_mask.mean(axis=0) * n_features == pytest.approx(
        [size] * n_features, rel=0.06
    )


def test_bootstrap_leaves_about_a_third_of_rows_out_of_bag():
    sampled_indices = sample_with_replacement(7, 100_000, 100_000)
    assert np.mean(np.bincount(sampled_indices) == 0) == pytest.approx(
        np.exp(-1), abs=0.005
    )


@pytest.mark.parametrize("n_features", [5, 60])
def test_feature_sampled_trees_match_recursive_reference(n_features):
    rng = np.random.default_rng(0)
    matrix = rng.poisson(0.7, (80, n_features)) * 0.5
    labels = rng.integers(3, size=80)
    rows = [
        {"topic": "t", "fold": 1, "label": label, "n_features": n_features}
        | {"indices": np.flatnonzero(dense_row), "weights": dense_row[dense_row > 0]}
        for dense_row, label in zip(matrix, labels)
    ]
    vectors = pa.Table.from_pylist(rows)
    settings = Settings(["topic"], [0], 3, 3, [TreeSpec(samples_features=True)] * 6)

    def compute_purity(row_mask):
        return (np.bincount(labels[row_mask]) ** 2).sum() / max(row_mask.sum(), 1)

    def build_reference_nodes(tree_index, node_id, row_mask):
        (feature_mask,) = settings.considered(
            vectors, np.array([tree_index * NODES_PER_TREE + node_id])
        )
        best_purity = compute_purity(row_mask)
        best_split = (NO_FEATURE, 0.0)
        for feature in (
            np.flatnonzero(feature_mask[:-1]).tolist() if node_id < 8 else ()
        ):
            for lower, upper in pairwise(np.unique(matrix[:, feature]).tolist()):
                is_left = matrix[:, feature] <= lower
                if (
                    split_purity := compute_purity(row_mask & is_left)
                    + compute_purity(row_mask & ~is_left)
                ) > best_purity + 1e-9:
                    best_purity = split_purity
                    best_split = (feature, (lower + upper) / 2)
                    left_mask = is_left
        yield tree_index, node_id, *best_split
        if best_split[0] != NO_FEATURE:
            yield from build_reference_nodes(
                tree_index, 2 * node_id, row_mask & left_mask
            )
            yield from build_reference_nodes(
                tree_index, 2 * node_id + 1, row_mask & ~left_mask
            )

    actual = grow(vectors, settings).select(
        ["member", "node_id", "feature", "threshold"]
    )
    expected = [
        node
        for tree_index in range(6)
        for node in build_reference_nodes(tree_index, 1, labels >= 0)
    ]
    assert_same_rows([node.values() for node in actual.to_pylist()], expected)


@pytest.mark.parametrize("part_rows", [1000, 30], ids=["whole", "split"])
def test_bootstrap_samples_match_training_size_and_ignore_row_order(
    spark, monkeypatch, part_rows
):
    monkeypatch.setattr(parts, "PART_ROWS", part_rows)
    rows = [
        ("t", n, 1 + (n >= 100), int(n % 4 == 0), "ab"[n % 4 == 0]) for n in range(260)
    ]

    def fit_forest_nodes(input_rows):
        schema = "topic string, id int, fold int, label int, text string"
        docs_df = spark.createDataFrame(input_rows, schema)
        data = TrainingSet(docs_df, BINARY, FeatureConfig(sets=("text",)), folds=2)
        return RandomForest(40, max_depth=1).fit(data).nodes.collect()

    nodes = fit_forest_nodes(rows)
    root_counts = Counter(
        (node.fold, node.n_rows) for node in nodes if node.node_id == 1
    )
    assert root_counts == {(1, 160): 40, (2, 100): 40}
    # The label 1 count in 160 samples is binomial, with mean 40 and standard deviation 5.5.
    minority_counts = [
        node.n_rows for node in nodes if node.fold == 1 and node.prediction == 1
    ]
    assert (
        len(minority_counts) == 40
        and 37 < np.mean(minority_counts) < 43
        and 3.5 < np.std(minority_counts) < 7.5
    )
    assert_same_rows(fit_forest_nodes(random.Random(0).sample(rows, len(rows))), nodes)


def test_spark_job_count_does_not_grow_with_topics_or_trees(spark, monkeypatch):
    monkeypatch.setattr(parts, "PART_ROWS", 30)

    def count_jobs(n_topics, n_trees):
        rows = messages({f"t{n}": 50 for n in range(n_topics)}, BINARY)
        config = FeatureConfig(sets=("text",))
        data = TrainingSet.of_own_rows(
            table(spark, "binary_train", rows), BINARY, config
        )
        spark.sparkContext.setJobGroup(job_group := f"forests of {n_trees}", "counted")
        nodes_df = RandomForest(n_trees, max_depth=1).fit(data).nodes
        assert nodes_df.filter("node_id = 1").count() == n_topics * n_trees
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_jobs(8, 12) <= count_jobs(1, 2) + 2


def test_scores_each_delivery_once_by_vote_share(spark, small_data_dir, tmp_path):
    scored_rows = scoring.forest_feed_rating(
        spark, small_data_dir, str(tmp_path)
    ).collect()
    feed_rows = spark.read.parquet(f"{small_data_dir}/message_feed.parquet").collect()
    assert sorted(row.delivery_id for row in scored_rows) == sorted(
        {row.delivery_id for row in feed_rows}
    )
    trained_topics = {
        row.topic
        for row in ModelStore(spark, f"{tmp_path}/models").stop_words().collect()
    }
    for row in scored_rows:
        if row.topic in trained_topics:
            assert sum(row.votes) == RandomForest().n_trees
            assert row.rating == np.argmax(row.votes) - ORDINAL.shift
            assert row.confidence == max(row.votes) / sum(row.votes)
        else:
            assert (row.votes, row.rating, row.confidence) == (None, None, None)
    assert (
        None in {row.rating for row in scored_rows}
        and len({row.confidence for row in scored_rows}) > 3
    )


def test_forest_without_sampling_matches_single_tree_predictions(spark, small_data_dir):
    forest = RandomForest(3, bootstrap=False, samples_features=False)
    scored_df = scoring.forest_feed_rating(spark, small_data_dir, forest=forest).drop(
        "votes"
    )
    confidence_expr = "CASE WHEN rating IS NOT NULL THEN 1::DOUBLE END AS confidence"
    expected_sql = f"SELECT * EXCLUDE (node_id), {confidence_expr} FROM ({scoring_sql.ORDINAL_FEED_PREDICTIONS})"
    assert assert_matches_sql(scored_df, expected_sql, small_data_dir) > 0


def test_forest_requires_at_least_one_tree():
    with pytest.raises(ValueError, match="one tree"):
        RandomForest(0)
