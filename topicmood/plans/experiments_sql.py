"""DuckDB reference queries for `experiments`."""

from topicmood.plans import steps_sql as steps

_SIZE_AGGREGATES = "count(*) AS n_topics, sum(n_rows)::BIGINT AS n_rows"

BINARY_OVERALL_SCORES = steps.build_query(
    steps.BINARY_CORPUS,
    steps.build_binary_cv_ctes(*steps.ALL_FEATURE_SETS),
    f"SELECT feature_set, {_SIZE_AGGREGATES}, {steps.BINARY_METRIC_MEANS} FROM per_topic GROUP BY ALL",
)

ORDINAL_OVERALL_SCORES = steps.build_query(
    steps.ORDINAL_CORPUS,
    steps.build_ordinal_cv_ctes(*steps.ALL_FEATURE_SETS),
    f"SELECT feature_set, model, {_SIZE_AGGREGATES}, {steps.ORDINAL_METRIC_MEANS} FROM per_topic GROUP BY ALL",
)

RESUMED_TOPIC_SCORES = steps.build_query(
    steps.ORDINAL_CORPUS,
    steps.build_ordinal_cv_ctes("text_cat"),
    """
SELECT topic, model, dense_rank() OVER (ORDER BY topic) AS topic_no,
       if(topic_no <= least(125, count(*) OVER (PARTITION BY model) // 2), 1, 2) AS run_no,
       n_rows, micro_mae, class_scaled_mae, macro_mae
FROM per_topic""",
)

RUNNING_MEANS = steps.build_query(
    steps.BINARY_CORPUS,
    steps.build_binary_cv_ctes(*steps.ALL_FEATURE_SETS),
    """
SELECT feature_set, row_number() OVER so_far AS topics_done, topic AS last_topic,
       avg(COLUMNS(['accuracy', 'f1_positive', 'mean_precision', 'macro_recall'])) OVER so_far
FROM per_topic WINDOW so_far AS (PARTITION BY feature_set ORDER BY topic)
QUALIFY topics_done % 15 = 0 OR topics_done = count(*) OVER (PARTITION BY feature_set)""",
)

ORDINAL_RUNNING_MEANS = steps.build_query(
    steps.ORDINAL_CORPUS,
    steps.build_ordinal_cv_ctes(*steps.ALL_FEATURE_SETS),
    """
SELECT feature_set, model, row_number() OVER so_far AS topics_done, topic AS last_topic,
       avg(COLUMNS(['micro_mae', 'class_scaled_mae', 'macro_mae'])) OVER so_far
FROM per_topic WINDOW so_far AS (PARTITION BY feature_set, model ORDER BY topic)
QUALIFY topics_done % 25 = 0 OR topics_done = count(*) OVER (PARTITION BY feature_set, model)""",
)

BINARY_TOPIC_SCORES = steps.build_query(
    steps.BINARY_CORPUS,
    steps.build_binary_cv_ctes(*steps.ALL_FEATURE_SETS),
    """
SELECT feature_set, topic, n_rows, n_own, n_rows - n_own AS n_borrowed,
       accuracy, f1_positive, mean_precision, macro_recall
FROM per_topic JOIN (SELECT DISTINCT topic, n_own FROM own) USING (topic)""",
)

ORDINAL_TOPIC_SCORES = steps.build_query(
    steps.ORDINAL_CORPUS,
    steps.build_ordinal_cv_ctes(*steps.ALL_FEATURE_SETS),
    """
SELECT feature_set, model, topic, n_rows, n_own, n_rows - n_own AS n_borrowed,
       micro_mae, class_scaled_mae, macro_mae
FROM per_topic JOIN (SELECT DISTINCT topic, n_own FROM own) USING (topic)""",
)
