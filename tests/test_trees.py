import random

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors

from tests.compare import assert_matches_sql, assert_same_rows
from topicmood.operators.features import FeatureConfig
from topicmood.operators.training import TrainingSet
from topicmood.operators.trees import DecisionTree
from topicmood.plans import models, models_sql, scoring, scoring_sql
from topicmood.scales import ORDINAL


def make_training_set(spark, texts_and_labels):
    rows = [("t", n, label, text) for n, (text, label) in enumerate(texts_and_labels)]
    documents_df = spark.createDataFrame(
        rows, "topic string, row_id int, label int, text string"
    )
    features = FeatureConfig(("filler",), sets=("text",), min_df=1)
    return TrainingSet(documents_df, ORDINAL, features, folds=None)


def make_text_from_counts(**counts):
    return " ".join(
        ["filler", *[word for word, count in counts.items() for _ in range(count)]]
    )


def fit_tree_nodes(data, max_depth=5, max_bins=None):
    """Fit a tree and return each node's id, prediction and threshold divided by the only term's IDF."""
    idf = data.vocabulary.first().idf
    nodes_df = DecisionTree(max_depth, max_bins).fit(data).describe()
    return nodes_df.selectExpr("node_id", "prediction", f"threshold / {idf}D")


def predict_with_mllib(spark, data, estimator):
    vectors = [
        (
            row.row_id,
            row.label,
            Vectors.sparse(row.n_features, row.indices, row.weights),
        )
        for row in data.vectors.collect()
    ]
    df = spark.createDataFrame(vectors, ["row_id", "label", "features"])
    return estimator.fit(df).transform(df).selectExpr("row_id", "int(prediction)")


def test_thresholds_are_midpoints_between_weights(spark):
    examples = zip([0, 0, 0, 1, 1, 3], [0, 0, 0, 2, 2, 4])
    data = make_training_set(
        spark, [(make_text_from_counts(x=count), label) for count, label in examples]
    )
    expected = [(1, 0, 0.5), (2, 0, None), (3, 2, 2.0), (6, 2, None), (7, 4, None)]
    assert_same_rows(fit_tree_nodes(data), expected)
    assert_same_rows(fit_tree_nodes(data, max_depth=0), [(1, 0, None)])


@pytest.mark.parametrize("in_parts", [False, True])
def test_only_lowest_thresholds_are_split_candidates(spark, request, in_parts):
    if in_parts:
        request.getfixturevalue("small_parts")
    data = make_training_set(
        spark,
        [(make_text_from_counts(x=count), int(count > 35)) for count in range(60)],
    )
    assert_same_rows(
        fit_tree_nodes(data, max_depth=2), [(1, 0, 30.5), (2, 0, None), (3, 1, None)]
    )


def test_quantile_thresholds_balance_row_counts(spark):
    counts = [0, 0, 1, 1, 2, 2, 2, 3]
    data = make_training_set(
        spark, [(make_text_from_counts(x=count), count) for count in counts]
    )
    assert_same_rows(
        fit_tree_nodes(data, max_bins=2), [(1, 2, 1.5), (2, 0, None), (3, 2, None)]
    )
    assert_same_rows(fit_tree_nodes(data, max_bins=4), fit_tree_nodes(data))
    with pytest.raises(ValueError, match="max_bins"):
        DecisionTree(max_bins=1)


@pytest.mark.parametrize(
    ("max_bins", "in_parts"), [(5, False), (32, False), (32, True)]
)
def test_quantile_bins_match_mllib(spark, request, max_bins, in_parts):
    if in_parts:
        request.getfixturevalue("small_parts")
    rng = random.Random(0)
    counts = [
        (int(100 * rng.random() ** 2), max(rng.randrange(-30, 60), 0))
        for _ in range(400)
    ]
    examples = [
        (make_text_from_counts(x=x, y=y), (x > 7) + (x > 57) + 2 * (y > 41))
        for x, y in counts
    ]
    data = make_training_set(spark, examples)
    expected_df = predict_with_mllib(
        spark, data, DecisionTreeClassifier(maxDepth=3, maxBins=max_bins)
    )
    actual_df = DecisionTree(3, max_bins).fit(data).predict(data.parts)
    assert_same_rows(actual_df.select("row_id", "prediction"), expected_df)


def test_topic_without_features_predicts_majority_label(spark):
    data = make_training_set(spark, [("filler", 3), ("filler", 1), ("filler", 3)])
    predictions_df = DecisionTree().fit(data).predict(data.parts)
    assert_same_rows(predictions_df.select("node_id", "prediction"), [(1, 3)] * 3)


def test_predictions_match_mllib_without_tied_gains(spark):
    examples = [
        (make_text_from_counts(x=x, y=y), min(4, x + 2 * (y > 1)))
        for x in range(4)
        for y in range(3)
        for _ in range(1 + 3 * x + 7 * y)
    ]
    data = make_training_set(spark, examples)
    expected_df = predict_with_mllib(spark, data, DecisionTreeClassifier(maxDepth=2))
    actual_df = DecisionTree(max_depth=2).fit(data).predict(data.parts)
    assert_same_rows(actual_df.select("row_id", "prediction"), expected_df)


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (models.tree_fit, models_sql.TREE_NODES),
        (scoring.score_feed_ordinal, scoring_sql.ORDINAL_FEED_PREDICTIONS),
    ],
    ids=["folds", "stored"],
)
def test_level_wise_training_matches_sql_reference(
    spark, sample_dir, small_parts, plan, sql
):
    assert assert_matches_sql(plan(spark, sample_dir), sql, sample_dir) > 0
