"""Tests for topics that are counted, fitted and scored in a single step. All data is synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, measure_data_movement
from tests.test_part_counts import FEATURES, make_text_df
from topicmood.operators.features import vectorize
from topicmood.operators.naive_bayes import NaiveBayes
from topicmood.operators.training import TrainingSet, predict_held_out_by_model
from topicmood.operators.trees import DecisionTree
from topicmood.scales import ORDINAL


@pytest.mark.parametrize(
    ("features", "text"),
    [
        (FEATURES, "text"),
        (
            replace(FEATURES, max_terms=17, use_idf=False),
            "split(text, ' ') || array(NULL, 'é')",
        ),
    ],
)
def test_held_out_predictions_match_fit_then_predict(spark, features, text):
    df = make_text_df(spark).withColumn("text", F.expr(text))
    data = TrainingSet(df.filter("topic != 'wordless'"), ORDINAL, features, folds=3)
    for classifier in (NaiveBayes(0.5), DecisionTree()):
        assert_same_rows(
            classifier.held_out(data), classifier.fit(data).predict(data.parts)
        )


def test_two_classifiers_shuffle_documents_once_without_shuffling_terms(spark):
    df = make_text_df(spark).filter("topic != 'wordless'")
    data = TrainingSet(df, ORDINAL, FEATURES, folds=3)
    classifiers = [NaiveBayes(), DecisionTree()]
    shuffle_metrics = measure_data_movement(
        spark, lambda: predict_held_out_by_model(data, classifiers).collect()
    )
    assert shuffle_metrics["rows"] == df.count()


def test_vectors_match_fitted_vocabulary_with_and_without_partitioning(
    spark, small_parts
):
    data = TrainingSet(make_text_df(spark), ORDINAL, FEATURES, folds=3)
    assert_same_rows(data.vectors, vectorize(data.parts, data.vocabulary, FEATURES))
