"""Tests for label counts shared between the trees of a partitioned topic. All data is synthetic."""

import numpy as np
import pyarrow as pa

from tests.compare import assert_same_rows, measure_data_movement
from tests.test_part_counts import FEATURES, make_text_df
from topicmood.kernels import trees
from topicmood.kernels.packed import pack
from topicmood.kernels.trees import TreeSpec, Settings
from topicmood.operators import parts
from topicmood.operators.grouped import apply_grouped
from topicmood.operators.training import TrainingSet
from topicmood.operators.trees import TreeEnsemble
from topicmood.scales import ORDINAL


def make_random_vectors(n_rows, n_features, n_labels, length=10):
    rng = np.random.default_rng(0)
    indices_by_row = [
        np.unique(n_features ** rng.random(length) // 1).astype(int)
        for _ in range(n_rows)
    ]
    common_fields = {
        "topic": "t",
        "feature_set": "text",
        "part_fold": 1,
        "part": 1,
        "fold": 1,
    }
    rows = [
        {
            **common_fields,
            "label": int(rng.integers(n_labels)),
            "n_features": n_features,
        }
        | {"indices": indices, "weights": rng.integers(1, 3, len(indices)) * 0.5}
        for indices in indices_by_row
    ]
    return pa.Table.from_pylist(rows)


def test_label_counts_are_shared_by_trees_whose_nodes_have_same_rows():
    vectors = make_random_vectors(2000, 3000, 5)
    single_tree = Settings(["topic"], [2], 5, 5)
    packed = pack(vectors, ["topic", "part_fold", "part"], [])
    empty_nodes = trees.grow(vectors, single_tree).slice(0, 0)
    multi_tree = single_tree._replace(
        folds=range(1, 11), recipes=[*map(TreeSpec, (2, 4, 32))]
    )
    single_bytes, multi_bytes = (
        trees.count_labels(packed, empty_nodes, s).nbytes
        for s in (single_tree, multi_tree)
    )
    assert multi_bytes < 1.2 * single_bytes


def test_feature_subsampling_avoids_full_scan_of_entries(monkeypatch):
    monkeypatch.setattr(trees._EncodedRows, "_count_all", None)
    settings = Settings(["topic"], [0], 5, 5, [TreeSpec(None, True, True)] * 4)
    assert len(trees.grow(make_random_vectors(500, 400, 5), settings)) > 20


def test_trees_with_shared_counts_are_unchanged_by_partitioning(spark, monkeypatch):
    ensemble = TreeEnsemble(
        (TreeSpec(), TreeSpec(2), TreeSpec(samples_features=True)), max_depth=3
    )
    expected_nodes = ensemble.fit(
        TrainingSet(make_text_df(spark), ORDINAL, FEATURES, folds=3)
    ).nodes.collect()
    monkeypatch.setattr(parts, "PART_ROWS", 25)
    monkeypatch.setattr(parts, "FAN_IN", 4)
    data = TrainingSet(make_text_df(spark), ORDINAL, FEATURES, folds=3)
    assert data.parts.split_groups.measures["most_parts"] > 1
    assert_same_rows(ensemble.fit(data).nodes, expected_nodes)


def test_first_pass_does_not_reshuffle_persisted_rows(spark):
    with parts.held_in_place(
        spark.range(100).selectExpr("id % 5 AS part"), ["part"], 3
    ) as persisted_df:
        first_pass_df = apply_grouped(
            persisted_df, ["part"], lambda rows: rows, "part bigint"
        )
        assert measure_data_movement(spark, first_pass_df.collect)["rows"] == 0
