import pytest

from tests.compare import assert_same_rows
from topicmood.operators.metrics import (
    BINARY_METRICS,
    ORDINAL_METRICS,
    binary_scores,
    ordinal_scores,
    overall_scores,
    running_scores,
    topic_scores,
)
from topicmood.scales import BINARY, ORDINAL


def make_predictions_df(spark, labels, predicted):
    return spark.createDataFrame(zip(labels, predicted), "label int, prediction int")


@pytest.mark.parametrize(
    ("labels", "predicted", "expected"),
    [
        ([1] * 8 + [0] * 2, [1] * 5 + [0] * 4 + [1], (0.6, 10 / 14, 13 / 24, 0.5625)),
        ([0, 0, 0], [0, 0, 0], (1.0, 0.0, 0.5, 0.5)),
    ],
)
def test_binary_scores(spark, labels, predicted, expected):
    scores_df = binary_scores(make_predictions_df(spark, labels, predicted), [])
    assert_same_rows(scores_df.select(*BINARY_METRICS), [expected])


@pytest.mark.parametrize(
    ("labels", "predicted", "expected"),
    [
        ([0, 0, 2, 4], [1, 0, 2, 1], (1.0, 2.0, 7 / 6)),
        ([0, 1, 2, 3, 4], [1, 2, 3, 4, 3], (1.0, 5.0, 1.0)),
    ],
)
def test_ordinal_scores(spark, labels, predicted, expected):
    scores_df = ordinal_scores(
        make_predictions_df(spark, labels, predicted), [], ORDINAL
    )
    assert_same_rows(scores_df.select(*ORDINAL_METRICS), [expected])


def test_scores_are_macro_averaged_over_folds_then_topics(spark):
    predictions_by_fold = {
        ("a", 1): [1, 1, 1],
        ("a", 2): [1, 0],
        ("b", 1): [0],
        ("b", 2): [1],
    }
    rows = [
        (*fold_key, 1, pred)
        for fold_key, preds in predictions_by_fold.items()
        for pred in preds
    ]
    predictions_df = spark.createDataFrame(
        rows, "topic string, fold int, label int, prediction int"
    )
    overall_df = overall_scores(topic_scores(predictions_df, [], BINARY), [], BINARY)
    assert_same_rows(
        overall_df.select("n_topics", "n_rows", "accuracy"), [(2, 7, 0.625)]
    )


@pytest.mark.parametrize(("step", "reported"), [(2, [2, 4, 5]), (5, [5]), (9, [5])])
def test_running_means_are_reported_at_each_step_and_once_at_end(
    spark, short_runs, step, reported
):
    metric_exprs = [f"double(id) AS {name}" for name in BINARY_METRICS]
    per_topic_df = spark.range(1, 6).selectExpr("string(id) AS topic", *metric_exprs)
    running_df = running_scores(per_topic_df, [], BINARY, step)
    expected = [(n, str(n), (n + 1) / 2) for n in reported]
    assert_same_rows(
        running_df.select("topics_done", "last_topic", "accuracy"), expected
    )
