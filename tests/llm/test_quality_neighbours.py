from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_low_quality_text,
    make_sentences,
    table,
)
from topicmood.llm.quality_neighbours import SHARPNESS, NeighbourClassifier, term_counts

LABELS_SCHEMA = "doc_id long, label int"
ROWS = [
    *(
        (n, make_sentences(n, 1 + n % 9) if n % 5 else make_low_quality_text(n))
        for n in range(600)
    ),
    (601, make_sentences(0, 3000)),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(1, 1), (2, None), (3, 7), (None, 0), (777, 0), (9006, 1)]
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 > 0)) for n in range(400)] + edge_case_labels, LABELS_SCHEMA
    )
    return NeighbourClassifier.fit(table(spark, ROWS), labels_df, max_examples=300)


@pytest.fixture(scope="module")
def scored(spark, model):
    return model.score(table(spark, ROWS)).collect()


def test_classifies_held_out_documents_accurately(model, scored):
    held_out = [row for row in scored if row.doc_id in range(400, 602)]
    assert len(model.examples) == 300
    assert np.mean([row.predicted == (row.doc_id % 5 > 0) for row in held_out]) >= 0.97


def test_score_is_weighted_vote_of_nearest_neighbours(model, scored):
    for row in [row for row in scored if row.doc_id in (*range(380, 430), 9004, 9005)]:
        cosines = model.examples @ model.embed(pa.array([row.text]))[0]
        nearest = np.argsort(-cosines)[: model.neighbours]
        expected = np.average(
            model.labels[nearest], weights=cosines[nearest] ** SHARPNESS
        )
        assert row.score == pytest.approx(expected, abs=1e-6)


def test_scores_match_reference_tf_idf_and_exact_svd(spark):
    def l2_normalize(vectors):
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    rows = ROWS[:100]
    labels = np.array([int(n % 5 > 0) for n in range(24)])
    labels_df = spark.createDataFrame([*enumerate(labels.tolist())], LABELS_SCHEMA)
    model = NeighbourClassifier.fit(
        table(spark, rows), labels_df, dimensions=10, neighbours=8
    )
    scores = [row.score for row in model.score(table(spark, rows)).collect()]

    counts = term_counts(pa.array([text for _, text in rows]))
    idf = 1 + np.log(25 / (1 + (counts[:24] > 0).sum(axis=0)))
    tf_idf = l2_normalize(np.sqrt(counts) * idf)
    vectors = l2_normalize(
        tf_idf @ np.linalg.svd(tf_idf[:24], full_matrices=False).Vh[:10].T
    )
    for score, cosines in zip(scores, vectors @ vectors[:24].T, strict=True):
        nearest = np.argsort(-cosines)[:8]
        vote_weights = cosines[nearest].clip(0) ** SHARPNESS
        assert score == pytest.approx(
            np.average(labels[nearest], weights=vote_weights), abs=1e-3
        )


def test_vote_includes_all_ties_with_kth_neighbour(spark):
    duplicates_df = table(spark, [(n, make_sentences(0, 3)) for n in range(4)])
    labels_df = spark.createDataFrame([(0, 0), (1, 1), (2, 1), (3, 1)], LABELS_SCHEMA)
    model = NeighbourClassifier.fit(duplicates_df, labels_df, neighbours=1)
    assert model.score(duplicates_df).first().score == pytest.approx(0.75)


def test_scores_every_row_and_rejects_empty_texts(scored):
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert {row.score for row in scored if row.doc_id in (9001, 9002, 9003)} == {0}


def test_filter_returns_predicted_good_rows_unchanged(spark, model, scored):
    actual = model.keep_good(table(spark, ROWS)).collect()
    extra_values = ("extra",) * len(CONFLICTING_COLUMNS)
    assert actual == [
        (row.doc_id, row.text, *extra_values) for row in scored if row.predicted
    ]


def test_empty_training_set_gives_neutral_score(spark):
    empty_model = NeighbourClassifier.fit(
        table(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert empty_model.score(table(spark, [])).collect() == []
    assert empty_model.score(table(spark, [(1, "some text")])).first().score == 0.5
