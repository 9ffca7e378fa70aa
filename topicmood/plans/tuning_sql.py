"""DuckDB reference queries for `tuning`. Each setting is run as a separate, full experiment."""

from topicmood.plans import steps_sql as steps


def _build_pool_share_query(percent: int) -> str:
    return steps.build_query(
        steps.build_corpus_ctes(*steps.BINARY_INPUTS, percent / 100),
        steps.build_binary_cv_ctes("text_cat"),
        f"""
SELECT {percent} AS share_percent, sum(n_rows - n_own)::BIGINT AS n_borrowed,
       avg(own_accuracy) AS own_accuracy, {steps.BINARY_METRIC_MEANS}
FROM per_topic JOIN (
    SELECT topic, count(*) AS n_own, avg((prediction = label)::INT) AS own_accuracy
    FROM bayes_predictions WHERE origin = 'own' GROUP BY ALL) USING (topic)
GROUP BY feature_set""",
    )


def _build_grid_point_query(min_df: int, smoothing: float) -> str:
    return steps.build_query(
        steps.build_binary_cv_ctes("text", min_df=min_df, smoothing=smoothing),
        f"""
SELECT {min_df} AS min_df, {smoothing}::DOUBLE AS smoothing, {steps.BINARY_METRIC_MEANS}
FROM per_topic GROUP BY feature_set""",
    )


SCORES_BY_POOL_SHARE = " UNION ALL ".join(
    f"SELECT * FROM ({_build_pool_share_query(percent)})" for percent in (0, 20, 30, 40)
)

_GRID = " UNION ALL ".join(
    f"({_build_grid_point_query(min_df, alpha)})"
    for min_df in (2, 5, 10)
    for alpha in (0.25, 0.5, 1, 2)
)
GRID_SCORES = steps.build_query(
    steps.BINARY_CORPUS,
    f"grid AS ({_GRID})",
    """
SELECT * EXCLUDE (top),
       row_number() OVER (ORDER BY accuracy < top - 1e-9, min_df, smoothing) = 1 AS best
FROM (SELECT *, max(accuracy) OVER () AS top FROM grid)""",
)

SCORES_BY_TREE_DEPTH = steps.build_query(
    steps.ORDINAL_CORPUS,
    steps.features("text"),
    steps.CROSS_VALIDATION_SPLIT,
    steps.trees(8),
    steps.build_tree_prediction_ctes(8),
    f"""
leaves AS (
    SELECT depth, topic, fold, count(*) AS n_leaves
    FROM nodes, range(9) AS d(depth)
    WHERE node_id >> depth = 1 OR node_id >> depth = 0 AND gain IS NULL GROUP BY ALL),
per_topic AS (
    SELECT depth, topic, avg(n_leaves) AS n_leaves, {steps.ORDINAL_METRIC_MEANS}
    FROM {steps.compute_ordinal_scores("tree_paths", "depth, topic, fold")}
    JOIN leaves USING (depth, topic, fold) GROUP BY ALL)""",
    f"""
SELECT depth::INT AS max_depth, avg(n_leaves) AS mean_leaves, {steps.ORDINAL_METRIC_MEANS}
FROM per_topic GROUP BY depth""",
)
