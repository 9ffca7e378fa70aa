"""Reports on two tiny made-up data sets, against rows that were worked out by hand.

In `plain` nothing can be borrowed. Topic "t" repeats good, good, bad, so its text tells the label.
Topics "tie" and "hint" alternate two labels without any text; only the concepts of "hint" tell.
In `pooled`, topics "t" and "u" share a pool of a few rows.
"""

from concurrent.futures import ThreadPoolExecutor
from itertools import product
from math import log

import pytest

from tests.compare import assert_same_rows
from tests.samples import write_tables
from topicmood.operators.features import FEATURE_SETS
from topicmood.plans import (
    analysis,
    borrowing,
    evaluation,
    models,
    preparation,
    scoring,
    tuning,
    vocabularies,
)

# The idf of the two words of topic "t", and their log odds in its final model.
GOOD, BAD = log(31 / 21), log(31 / 11)
GOOD_LOG_ODDS = log((20 * GOOD + 1) * (20 * BAD + 4) / (40 * GOOD + 4))
BAD_LOG_ODDS = log((10 * BAD + 1) * (40 * GOOD + 4) / (20 * BAD + 4))


def with_row_ids(*rows):
    names = ("topic", "label", "text", "categories", "concepts", "message_id")
    return [
        {"row_id": row_id, **dict(zip(names, row))} for row_id, row in enumerate(rows)
    ]


def make_separable_rows(high, low):
    first = [("t", high, "good", "/Sports/sports and"), ("t", high, "good", "sports")]
    return [
        *first,
        *[("t", low, "bad"), ("t", high, "good"), ("t", high, "good")] * 10,
    ][:30]


def make_empty_text_rows(high, low):
    hints = [("hint", low, None, None, "down"), ("hint", high, None, None, "up")]
    return [("tie", low), ("tie", high)] * 20 + hints * 20


TABLES = {
    "plain": {
        "binary_train": with_row_ids(
            *make_separable_rows(1, 0), *make_empty_text_rows(1, 0)
        ),
        "ordinal_train": with_row_ids(
            *make_separable_rows(2, -2), *make_empty_text_rows(1, -1)
        ),
    },
    "pooled": {
        "binary_train": with_row_ids(
            *make_separable_rows(1, 0),
            *[("u", 1, "good")] * 30,
            *[(*pair, "123", ";", "", 7) for pair in (("x", 0), ("x", 1), (None, 5))],
        ),
        "binary_pool": with_row_ids(
            ("t", 1, "good"), ("t", 1, "bad"), (None, 0, "bad"), ("t", float("nan"))
        ),
        "ordinal_train": with_row_ids(
            *make_separable_rows(2, -2), *[("u", 2, "good")] * 29, ("u", 0, "good")
        ),
        "ordinal_pool": with_row_ids(
            ("new", 2, "good", "sports sports"),
            ("t", 2, "bad"),
            (None, 1, "good"),
            ("t", None),
        ),
    },
}

# For each report: its data set, a condition on its rows, and the rows that meet it.
EXAMPLES = {
    preparation.input_profile: (
        "pooled",
        "true",
        [
            ("binary_train", 63, 1, 1, 3, 61, 63, 1, 1),
            ("binary_pool", 4, 1, 1, 1, 4, 4, 0, 0),
            ("ordinal_train", 60, 0, 0, 0, 58, 60, 0, 0),
            ("ordinal_pool", 4, 1, 1, 1, 3, 4, 0, 0),
        ],
    ),
    preparation.topic_slice: (
        "pooled",
        "position IN (2, 30, 31)",
        [
            (1, 2, None, "t", 2, "good", "sports", None),
            (29, 30, None, "t", -2, "bad", None, None),
        ],
    ),
    borrowing.topic_categories: (
        "pooled",
        "true",
        [("t", "sports", 2), ("t", "and", 1)],
    ),
    borrowing.fold_splits: (
        "pooled",
        "fold IN (1, 10)",
        [
            *(("t", 1, 4, 19, 3, 0), ("t", 1, 0, 9, 1, 0)),
            *(("t", 10, 4, 20, 2, 2), ("t", 10, 0, 9, 1, 0)),
            *(("u", 1, 4, 27, 4, 0), ("u", 1, 2, 1, 0, 0)),
            *(("u", 10, 4, 29, 2, 2), ("u", 10, 2, 0, 1, 0)),
        ],
    ),
    borrowing.borrow_shortfall: (
        "pooled",
        "true",
        [
            ("t", 2, 8, 2, 6, 1, 0, 1.0),
            ("t", -2, 4, 0, 4, 0, None, None),
            ("u", 2, 11, 2, 9, 2, 0, 0.0),
            ("u", 0, 0, 0, 0, 0, None, None),
        ],
    ),
    borrowing.borrow_sources: (
        "pooled",
        "true",
        [("t", "t", 2, 2, 2 / 3), ("t", None, 1, 0, 1 / 3), ("u", "t", 2, 2, 1.0)],
    ),
    vocabularies.vocabulary_coverage: (
        "plain",
        "topic != 'tie'",
        [
            ("t", "text", 30, 30, 2, 2, 30, 0),
            ("t", "text_cat", 30, 34, 4, 2, 30, 0),
            ("t", "text_con", 30, 30, 2, 2, 30, 0),
            ("hint", "text", 40, 40, 1, 1, 40, 0),
            ("hint", "text_cat", 40, 0, 0, 0, 0, 40),
            ("hint", "text_con", 40, 80, 3, 3, 80, 0),
        ],
    ),
    models.nb_fit: (
        "plain",
        "topic != 'hint' AND fold = 7",
        [
            ("t", 7, 1, "good", log(19 / 29), log((18 * GOOD + 1) / (18 * GOOD + 2))),
            ("t", 7, 1, "bad", log(19 / 29), log(1 / (18 * GOOD + 2))),
            ("t", 7, 0, "good", log(10 / 29), log(1 / (9 * BAD + 2))),
            ("t", 7, 0, "bad", log(10 / 29), log((9 * BAD + 1) / (9 * BAD + 2))),
            ("tie", 7, 0, "", log(1 / 2), 0.0),
            ("tie", 7, 1, "", log(1 / 2), 0.0),
        ],
    ),
    scoring.indicative_terms: (
        "plain",
        "topic != 'hint'",
        [
            ("t", 1, 1, "text_cat", "good", GOOD_LOG_ODDS),
            ("t", 1, 2, "text_con", "good", GOOD_LOG_ODDS),
            ("t", 0, 1, "text_cat", "bad", BAD_LOG_ODDS),
            ("t", 0, 2, "text_con", "bad", BAD_LOG_ODDS),
        ],
    ),
    models.tree_term_importance: (
        "plain",
        "true",
        [
            ("t", "text_cat", "good", 10, 10, 1.0),
            ("hint", "text_con", "down", 10, 10, 1.0),
        ],
    ),
    evaluation.per_fold_features_cross_validation: (
        "plain",
        "topic != 'hint'",
        [("t", 2.0, 1.0, 1.0, 1.0, 1.0), ("tie", 1.0, 0.5, 0.0, 0.25, 0.5)],
    ),
    evaluation.holdout_evaluation: (
        "pooled",
        "true",
        [(name, "t", 30, 2, 0.5, 2 / 3, 0.5, 0.25) for name in FEATURE_SETS],
    ),
    evaluation.shared_model_evaluation: (
        "pooled",
        "true",
        [("new", 0, 1, 0.0, 0.0, 0.0), ("t", 30, 1, 4.0, 0.8, 4.0)],
    ),
    analysis.ordinal_confusion_matrix: (
        "plain",
        "n_rows > 0 OR (label = 3 AND prediction = 0)",
        [
            (model, *cell)
            for model in ("naive_bayes", "tree")
            for cell in (
                *(
                    ("own", 0, 0, 10, 1.0),
                    ("own", 1, 1, 40, 1.0),
                    ("own", 4, 4, 20, 1.0),
                ),
                *(
                    ("own", 3, 0, 0, 0.0),
                    ("own", 3, 1, 20, 0.5),
                    ("own", 3, 3, 20, 0.5),
                ),
                ("borrowed", 3, 0, 0, None),
            )
        ],
    ),
    analysis.best_setup_per_topic: (
        "plain",
        "true",
        [
            ("t", "text", "naive_bayes", 0.0, 0.0),
            ("tie", "text", "naive_bayes", 1.0, 1.0),
            ("hint", "text_con", "naive_bayes", 0.0, 1.0),
        ],
    ),
    analysis.feature_set_gain: (
        "plain",
        "true",
        [
            ("text_cat", 0, 3, 0, 0.0, 0.0),
            ("text_con", 1, 2, 0, 1 / 6, 1 / 6),
            ("both", 1, 2, 0, 1 / 6, 1 / 6),
        ],
    ),
    analysis.confident_errors: (
        "plain",
        "true",
        [("tie", place, 29 + 2 * place, 1, 0, 0.0, None) for place in range(1, 6)],
    ),
    tuning.tree_depth_sweep: (
        "plain",
        "true",
        [
            (0, 1.0, 10 / 9, 2.8 / 3, 4 / 3),
            *((depth, 4 / 3, 2 / 3, 1.6 / 3, 2 / 3) for depth in range(1, 9)),
        ],
    ),
    tuning.pool_share_sweep: (
        "pooled",
        "true",
        [
            (0, 0, 1.0, 1.0, 1.0, 0.75, 0.75),
            *(
                (percent, 5, 1.0, 59 / 60, 59 / 60, 0.7375, 0.7375)
                for percent in (20, 30, 40)
            ),
        ],
    ),
    tuning.nb_grid_search: (
        "plain",
        "true",
        [
            (*setting, 2 / 3, 1 / 3, 0.5, 2 / 3, setting == (2, 0.25))
            for setting in product((2, 5, 10), (0.25, 0.5, 1.0, 2.0))
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """The selected reports, several at a time."""
    folders = {
        name: write_tables(tmp_path_factory.mktemp(name), TABLES[name])
        for name in TABLES
    }

    def run(plan):
        name, condition, _ = EXAMPLES[plan]
        return plan(spark, folders[name]).filter(condition).collect()

    selected = [item for item in request.session.items if item.module is request.module]
    plans = [item.callspec.params["plan"] for item in selected]
    threads = ThreadPoolExecutor(4)
    yield {plan: threads.submit(run, plan) for plan in plans}
    threads.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plan", EXAMPLES, ids=lambda plan: plan.__name__)
def test_report_gives_the_worked_rows(results, plan):
    def in_order(rows):
        return sorted(rows, key=lambda row: repr(row[:2]))

    assert_same_rows(in_order(results[plan].result()), in_order(EXAMPLES[plan][2]))
