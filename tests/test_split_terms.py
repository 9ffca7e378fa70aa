"""Tests for how the terms of a split topic are shuffled. All text is synthetic."""

import pytest

from tests.compare import assert_same_rows, measure_data_movement
from tests.test_part_counts import FEATURES, make_text_df
from topicmood.operators import parts
from topicmood.operators.naive_bayes import NaiveBayes
from topicmood.operators.packed import pack_split_groups
from topicmood.operators.training import TrainingSet
from topicmood.scales import ORDINAL

N_ROWS, N_TERMS = 120, 200


def make_large_vocabulary_topic(spark, monkeypatch, folds):
    """Build a training set with one topic split into 6 parts, each containing every term."""
    monkeypatch.setattr(parts, "PART_ROWS", N_ROWS // 6)
    text = " ".join(f"v{n}" for n in range(N_TERMS))
    rows = [("t", n, n % 3 + 1, n % 5, text) for n in range(N_ROWS)]
    schema = "topic string, id int, fold int, label int, text string"
    return TrainingSet(
        spark.createDataFrame(rows, schema), ORDINAL, FEATURES, folds=folds
    )


def test_model_terms_are_not_shuffled_once_per_part(spark, monkeypatch):
    data = make_large_vocabulary_topic(spark, monkeypatch, 3)
    model = NaiveBayes().fit(data)
    assert (
        measure_data_movement(spark, model.predict(data.parts).collect)["rows"]
        < N_ROWS + 2 * N_TERMS
    )


@pytest.mark.parametrize("folds", [None, 3])
def test_packed_term_scores_match_unsplit_topic_scores(spark, monkeypatch, folds):
    def compute_scores():
        data = TrainingSet(make_text_df(spark), ORDINAL, FEATURES, folds=folds)
        return NaiveBayes().held_out(data).filter("topic != 'wordless'").collect()

    unsplit_scores = compute_scores()
    monkeypatch.setattr(parts, "PART_ROWS", 40)
    assert_same_rows(compute_scores(), unsplit_scores)


def test_vocabulary_is_not_shuffled_once_per_part(spark, monkeypatch):
    data = make_large_vocabulary_topic(spark, monkeypatch, None)
    assert data.vocabulary.count() == N_TERMS
    assert (
        measure_data_movement(spark, lambda: pack_split_groups(data))["rows"]
        < N_ROWS + 3 * N_TERMS
    )


def test_part_counts_are_merged_without_shuffling_a_row_per_term_and_part(
    spark, monkeypatch
):
    data = make_large_vocabulary_topic(spark, monkeypatch, 3)
    assert (
        measure_data_movement(spark, lambda: data.labelled_terms)["rows"]
        < N_ROWS + N_TERMS
    )
    term_counts = data.labelled_terms.select("df", "total", "counts").collect()
    assert term_counts == [(N_ROWS, N_ROWS, [N_ROWS // 15] * 15)] * (N_TERMS + 1)


@pytest.mark.parametrize("part_rows", [10, 1000])
def test_packed_model_scores_batch_without_shuffling_a_row_per_term(
    spark, monkeypatch, part_rows
):
    data = make_large_vocabulary_topic(spark, monkeypatch, None)
    model = NaiveBayes().fit(data)
    packed_model = model.packed()
    monkeypatch.setattr(parts, "PART_ROWS", part_rows)
    topic_expr = "array('t', 'unknown', NULL)[id % 3] AS topic"
    batch = parts.PartitionedGroups.of(
        data.documents.selectExpr(topic_expr, "id", "left(text, id * 9) AS text")
    )
    assert (
        measure_data_movement(spark, packed_model.predict(batch).collect)["rows"]
        < N_ROWS + N_TERMS / 10
    )
    assert_same_rows(packed_model.predict(batch), model.predict(batch))
