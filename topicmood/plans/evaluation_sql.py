"""DuckDB reference queries for `evaluation`."""

from topicmood.plans import steps_sql as steps
from topicmood.plans.borrowing_sql import BINARY_CORPUS, ORDINAL_CORPUS
from topicmood.plans.models_sql import ORDINAL_BAYES_PREDICTIONS

_SELECT_TOPIC_SCORES = "SELECT * EXCLUDE (feature_set) FROM per_topic"

BINARY_FOLD_SCORES = steps.build_query(
    steps.BINARY_CORPUS,
    steps.build_binary_cv_ctes(*steps.ALL_FEATURE_SETS),
    "SELECT * EXCLUDE (n_rows) FROM per_fold",
)

ORDINAL_FOLD_SCORES = f"""
SELECT * EXCLUDE (n_right)
FROM {steps.compute_ordinal_scores(f"({ORDINAL_BAYES_PREDICTIONS})", "feature_set, topic, fold")}"""

BINARY_OWN_ROW_SCORES = steps.build_query(
    steps.build_corpus_ctes(*steps.BINARY_INPUTS, 0),
    steps.build_binary_cv_ctes("text"),
    _SELECT_TOPIC_SCORES,
)

ORDINAL_OWN_ROW_SCORES = steps.build_query(
    steps.build_corpus_ctes(*steps.ORDINAL_INPUTS, 0),
    steps.build_ordinal_cv_ctes("text_con"),
    _SELECT_TOPIC_SCORES,
)

MAJORITY_SCORES = f"""
WITH corpora AS (
    SELECT 'binary' AS task, * FROM ({BINARY_CORPUS}) UNION ALL
    SELECT 'ordinal', * FROM ({ORDINAL_CORPUS})),
guesses AS (
    SELECT task, topic, k AS fold, label AS prediction
    FROM corpora, range(1, 11) AS f(k) WHERE corpora.fold != k GROUP BY task, topic, k, label
    QUALIFY row_number() OVER (PARTITION BY task, topic, k ORDER BY count(*) DESC, label) = 1)
SELECT task, topic, sum(n)::BIGINT AS n_rows, avg(hits) AS accuracy, avg(miss) AS micro_mae
FROM (SELECT task, topic, fold, count(*) AS n, avg((prediction = label)::INT) AS hits,
             avg(abs(prediction - label)) AS miss
      FROM corpora JOIN guesses USING (task, topic, fold) GROUP BY ALL)
GROUP BY ALL"""

_STRATIFIED_FOLD_EXPR = (
    "(row_number() OVER (PARTITION BY topic ORDER BY label, position) - 1) % 10 + 1"
)
STRATIFIED_SCORES = steps.build_query(
    steps.build_corpus_ctes(*steps.BINARY_INPUTS, 0.4, _STRATIFIED_FOLD_EXPR),
    steps.build_binary_cv_ctes("both"),
    _SELECT_TOPIC_SCORES,
)

# Treat each (topic, fold) pair as a separate topic whose corpus is the other nine folds.
PER_FOLD_FEATURE_SCORES = steps.build_query(
    f"""
whole AS ({BINARY_CORPUS}),
corpus AS (
    SELECT whole.* REPLACE (k || ':' || topic AS topic)
    FROM whole, range(1, 11) AS f(k) WHERE fold != k)""",
    steps.features("text"),
    steps.FULL_TRAINING_SPLIT,
    f"""
tests AS (SELECT * REPLACE (fold || ':' || topic AS topic, 0 AS fold), topic AS name FROM whole),
test_weights AS {steps.compute_tfidf_weights("tests")}""",
    steps.naive_bayes(),
    steps.BAYES_PREDICTIONS,
    f"""
SELECT name AS topic, avg(coalesce(size, 0)) AS mean_vocabulary_size, {steps.BINARY_METRIC_MEANS}
FROM {steps.compute_binary_scores("bayes_predictions", "topic, name")}
LEFT JOIN (SELECT topic, count(*) AS size FROM features GROUP BY ALL) USING (topic)
GROUP BY name""",
)

HOLDOUT_SCORES = steps.build_query(
    steps.build_corpus_ctes(*steps.BINARY_INPUTS, 0),
    steps.features(*steps.ALL_FEATURE_SETS),
    steps.build_test_split_ctes(
        steps.filter_valid_rows("binary_pool", steps.BINARY_LABELS), "row_id"
    ),
    steps.naive_bayes(),
    steps.BAYES_PREDICTIONS,
    f"""
SELECT feature_set, topic, n_train, n_rows AS n_test,
       accuracy, f1_positive, mean_precision, macro_recall
FROM {steps.compute_binary_scores("bayes_predictions", "feature_set, topic")}
JOIN (SELECT topic, count(*) AS n_train FROM corpus GROUP BY ALL) USING (topic)""",
)


def _merge_topics(table: str) -> str:
    valid_rows = steps.filter_valid_rows(table, steps.ORDINAL_LABELS)
    return f"(SELECT * REPLACE ('' AS topic, label + 2 AS label), topic AS name FROM {valid_rows})"


_ALL_TRAINING_ROWS = steps.enrich_messages(_merge_topics("ordinal_train"))
SHARED_MODEL_SCORES = steps.build_query(
    f"corpus AS (SELECT *, row_id AS position FROM {_ALL_TRAINING_ROWS})",
    steps.features("both"),
    steps.build_test_split_ctes(_merge_topics("ordinal_pool"), "row_id"),
    steps.naive_bayes(),
    steps.BAYES_PREDICTIONS,
    f"""
SELECT name AS topic, coalesce(n, 0) AS n_train, n_rows AS n_test,
       micro_mae, class_scaled_mae, macro_mae
FROM {steps.compute_ordinal_scores("bayes_predictions", "name")}
LEFT JOIN (SELECT name, count(*) AS n FROM corpus GROUP BY ALL) USING (name)""",
)
