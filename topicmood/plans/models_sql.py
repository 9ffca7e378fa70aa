"""DuckDB SQL reference queries for the `models` plans."""

from topicmood.plans import steps_sql as steps

_TREE_CTES = f"{steps.ORDINAL_CORPUS}, {steps.build_ordinal_cv_ctes('both')}"
_CORPUS_ROW_COLUMNS = "topic, origin, row_id, fold, label"

FOLD_MODEL_PARAMETERS = steps.build_query(
    steps.BINARY_CORPUS,
    steps.build_binary_cv_ctes("text"),
    "SELECT topic, fold, label, term, log_prior, log_theta FROM thetas",
)

BINARY_BAYES_PREDICTIONS = steps.build_query(
    steps.BINARY_CORPUS,
    steps.build_binary_cv_ctes(*steps.ALL_FEATURE_SETS),
    f"SELECT feature_set, {_CORPUS_ROW_COLUMNS}, prediction, score FROM bayes_predictions",
)

ORDINAL_BAYES_PREDICTIONS = steps.build_query(
    steps.ORDINAL_CORPUS,
    steps.features(*steps.ALL_FEATURE_SETS),
    steps.CROSS_VALIDATION_SPLIT,
    steps.naive_bayes(),
    steps.BAYES_PREDICTIONS,
    f"SELECT feature_set, {_CORPUS_ROW_COLUMNS}, prediction, class_index FROM bayes_predictions",
)

_SELECT_NODES_WITH_TERMS = """
SELECT topic, fold, node_id, n_rows, prediction, block, term, threshold, gain
FROM nodes LEFT JOIN features USING (feature_set, topic, feature)"""

TREE_NODES = steps.build_query(_TREE_CTES, _SELECT_NODES_WITH_TERMS)

QUANTILE_TREE_NODES = steps.build_query(
    steps.ORDINAL_CORPUS,
    steps.features("both"),
    steps.CROSS_VALIDATION_SPLIT,
    " UNION ALL ".join(
        f"SELECT {n} AS max_bins, * FROM ({steps.build_query(steps.trees(max_bins=n), _SELECT_NODES_WITH_TERMS)})"
        for n in (2, 4, 32)
    ),
)

TREE_PREDICTIONS = steps.build_query(
    _TREE_CTES,
    f"SELECT {_CORPUS_ROW_COLUMNS}, node_id, prediction FROM tree_predictions",
)

TERM_IMPORTANCES = f"""
SELECT topic, block, term, count(*) AS n_splits, count(DISTINCT fold) AS n_trees,
       sum(n_rows * gain) / sum(sum(n_rows * gain)) OVER (PARTITION BY topic) AS importance
FROM ({TREE_NODES}) WHERE gain IS NOT NULL GROUP BY topic, block, term"""
