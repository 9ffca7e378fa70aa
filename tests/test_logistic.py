import random
from collections import defaultdict

import numpy as np
import pytest

from tests.compare import run_sql_as_dicts
from tests.samples import messages, table
from topicmood.operators import parts
from topicmood.plans import borrowing_sql, models, vocabularies_sql
from topicmood.scales import BINARY

ALLOWED_EXCESS_LOSS = 0.02

LABELLED_VECTORS_SQL = f"""
SELECT * FROM ({vocabularies_sql.FEATURE_VECTORS})
JOIN ({borrowing_sql.BINARY_CORPUS}) USING (topic, origin, row_id) WHERE feature_set = 'text'"""


def group_by_topic(rows):
    rows_by_topic = defaultdict(list)
    for row in rows:
        rows_by_topic[row["topic"]].append(row)
    return rows_by_topic


def to_matrix_and_labels(rows):
    matrix = np.zeros((len(rows), rows[0]["n_features"] + 1))
    for matrix_row, row in zip(matrix, rows):
        matrix_row[row["indices"]], matrix_row[-1] = row["weights"], 1
    return matrix, np.array([row["label"] for row in rows])


def log_loss(margins, labels):
    return np.logaddexp(0, (1 - 2 * labels) * margins).mean()


def brute_force_min_loss(matrix, labels):
    """Estimate the minimum log loss using dense Newton steps with a grid line search."""
    margins = np.zeros(len(labels))
    for _ in range(60):
        probs = np.exp(-np.logaddexp(0, -margins))
        hessian = matrix.T * (probs * (1 - probs)) @ matrix + 1e-9 * np.eye(
            matrix.shape[1]
        )
        step = matrix @ np.linalg.solve(hessian, matrix.T @ (labels - probs))
        candidates = [
            margins + step_size * step for step_size in (0, *0.5 ** np.arange(25))
        ]
        margins = min(candidates, key=lambda candidate: log_loss(candidate, labels))
    return log_loss(margins, labels)


def assert_fits_are_near_optimal(spark, folder):
    corpora = group_by_topic(run_sql_as_dicts(LABELLED_VECTORS_SQL, folder))
    fits = models.logistic_fit(spark, folder).collect()
    assert sorted(fit.topic for fit in fits) == sorted(corpora)
    for fit in fits:
        matrix, labels = to_matrix_and_labels(corpora[fit.topic])
        assert (
            matrix.shape == (fit.n_rows, fit.n_features + 1) and fit.iterations <= 100
        )
        margins = matrix @ [*fit.coefficients, fit.intercept]
        assert fit.log_loss == pytest.approx(log_loss(margins, labels))
        assert (
            fit.log_loss <= brute_force_min_loss(matrix, labels) + ALLOWED_EXCESS_LOSS
        )


def test_reported_loss_is_correct_and_near_optimal(spark, data_dir):
    assert_fits_are_near_optimal(spark, data_dir)


def test_split_topic_loss_is_correct_and_near_optimal(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(parts, "PART_ROWS", 80)
    monkeypatch.setattr(parts, "FAN_IN", 2)
    assert_fits_are_near_optimal(spark, sample_dir)


def test_held_out_probabilities_rank_positives_above_negatives(spark, data_dir):
    rows = models.logistic_predict(spark, data_dir).collect()
    assert len(rows) == len(run_sql_as_dicts(borrowing_sql.BINARY_CORPUS, data_dir))
    assert all(
        0 <= r.probability <= 1 and r.prediction == (r.probability > 0.5) for r in rows
    )
    positive, negative = (
        np.array([r.probability for r in rows if r.label == c]) for c in (1, 0)
    )
    assert (positive[:, None] > negative).mean() > 0.65

    single_class = [
        group
        for group in group_by_topic(rows).values()
        if len({row.label for row in group}) == 1
    ]
    assert single_class and all(
        row.prediction == row.label for group in single_class for row in group
    )


@pytest.mark.parametrize("part_rows", [1000, 100], ids=["whole", "split"])
def test_training_excludes_held_out_fold(spark, sample_dir, monkeypatch, part_rows):
    monkeypatch.setattr(parts, "PART_ROWS", part_rows)
    corpus = group_by_topic(run_sql_as_dicts(LABELLED_VECTORS_SQL, sample_dir))["big"]
    predictions = (
        models.logistic_predict(spark, sample_dir).filter("topic = 'big'").collect()
    )
    assert len(predictions) == len(corpus)
    for fold, reported_loss in {(row.fold, row.train_log_loss) for row in predictions}:
        min_loss = brute_force_min_loss(
            *to_matrix_and_labels([row for row in corpus if row["fold"] != fold])
        )
        assert min_loss - 1e-6 <= reported_loss <= min_loss + ALLOWED_EXCESS_LOSS
