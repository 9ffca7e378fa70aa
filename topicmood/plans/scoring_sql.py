"""DuckDB SQL reference queries for the `scoring` plans."""

from topicmood.plans import steps_sql as steps
from topicmood.plans.analysis_sql import BEST_SETUPS

_FEED_TEST_SPLIT = steps.build_test_split_ctes(
    "(SELECT DISTINCT * FROM message_feed)", "delivery_id"
)

FINAL_MODEL_PARAMETERS = steps.build_query(
    steps.BINARY_CORPUS,
    steps.features("both"),
    steps.FULL_TRAINING_SPLIT,
    steps.naive_bayes(),
    "SELECT topic, label, block, term, idf, n_class, log_prior, log_theta FROM thetas",
)

INDICATIVE_TERMS = f"""
WITH model AS ({FINAL_MODEL_PARAMETERS})
SELECT topic, label, (row_number() OVER (PARTITION BY topic, label
                      ORDER BY round(log_odds, 6) DESC, block, term))::INT AS place,
       block, term, log_odds
FROM (SELECT topic, one.label, block, term, one.log_theta - other.log_theta AS log_odds
      FROM model AS one JOIN model AS other USING (topic, block, term))
WHERE log_odds > 0.000001 QUALIFY place <= 10"""

BINARY_FEED_PREDICTIONS = steps.build_query(
    steps.BINARY_CORPUS,
    steps.features("both"),
    _FEED_TEST_SPLIT,
    steps.naive_bayes(),
    steps.BAYES_PREDICTIONS,
    """
SELECT delivery_id, tests.message_id, tests.topic, prediction, confidence
FROM tests LEFT JOIN bayes_predictions USING (delivery_id)""",
)

ORDINAL_FEED_PREDICTIONS = steps.build_query(
    steps.ORDINAL_CORPUS,
    steps.features("both"),
    _FEED_TEST_SPLIT,
    steps.trees(),
    steps.build_tree_prediction_ctes(),
    """
SELECT delivery_id, tests.message_id, tests.topic, node_id, prediction - 2 AS rating
FROM tests LEFT JOIN tree_predictions USING (delivery_id)""",
)

_ALL_CONFIG_FEED_PREDICTIONS = steps.build_query(
    steps.ORDINAL_CORPUS,
    steps.features(*steps.ALL_FEATURE_SETS),
    _FEED_TEST_SPLIT,
    steps.naive_bayes(),
    steps.BAYES_PREDICTIONS,
    steps.trees(),
    steps.build_tree_prediction_ctes(),
    """
SELECT delivery_id, feature_set, model, prediction - 2 AS rating
FROM (FROM bayes_predictions UNION ALL BY NAME FROM tree_predictions)""",
)

BEST_CONFIG_FEED_PREDICTIONS = f"""
SELECT delivery_id, message_id, topic, feature_set, model, micro_mae AS cv_micro_mae, rating
FROM (SELECT DISTINCT delivery_id, message_id, topic FROM message_feed)
LEFT JOIN ({BEST_SETUPS}) USING (topic)
LEFT JOIN ({_ALL_CONFIG_FEED_PREDICTIONS}) USING (delivery_id, feature_set, model)"""
