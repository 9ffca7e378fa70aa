"""Common table expression (CTE) builders for the DuckDB queries in the `*_sql` modules.

These are brute-force reference implementations that are not meant to scale. They share no code with
the Spark jobs that are tested against them.
"""

from __future__ import annotations

BINARY_LABELS = "(0, 1)"
ORDINAL_LABELS = "(-2, -1, 0, 1, 2)"
ALL_FEATURE_SETS = ("text", "text_cat", "text_con", "both")
BINARY_METRIC_MEANS = """avg(accuracy) AS accuracy, avg(f1_positive) AS f1_positive,
    avg(mean_precision) AS mean_precision, avg(macro_recall) AS macro_recall"""
ORDINAL_METRIC_MEANS = """avg(micro_mae) AS micro_mae, avg(class_scaled_mae) AS class_scaled_mae,
    avg(macro_mae) AS macro_mae"""


def build_query(*clauses: str) -> str:
    """Build a WITH query. The last argument is the final SELECT and the others are its CTEs."""
    return "WITH " + ",".join(clauses[:-1]) + "\n" + clauses[-1]


def clean_text(text_expr: str) -> str:
    """Replace mentions, non-letters and URLs with spaces, collapse whitespace and lowercase."""
    noise_pattern = r"@[A-Za-z]+|[^A-Za-z \t]|\w+://[^ \t\n\v\f\r]+"
    denoised = f"regexp_replace(coalesce({text_expr}, ''), '{noise_pattern}', ' ', 'g')"
    return rf"lower(trim(regexp_replace({denoised}, '[ \t]+', ' ', 'g')))"


def lowercase_text(text_expr: str) -> str:
    """Lowercase text. DuckDB maps characters 1:1, but Unicode maps the dotted capital I to two."""
    return f"lower(replace({text_expr}, chr(304), 'i' || chr(775)))"


def enrich_messages(table: str) -> str:
    """Clean the text and annotations of a message table, and add `text_cat` and `text_con`."""
    categories = f"replace(replace(replace({lowercase_text('categories')}, '/', ' '), ';', ''), ',', '')"
    concepts = f"replace({lowercase_text('concepts')}, ';', ' ')"
    return f"""(
    SELECT *, text || ' ' || categories AS text_cat, text || ' ' || concepts AS text_con
    FROM (SELECT * REPLACE ({clean_text("text")} AS text, {clean_text(categories)} AS categories,
                            {clean_text(concepts)} AS concepts) FROM {table}))"""


def split_documents(documents: str) -> str:
    """Return one row per document and `block`, with its raw tokens in `pieces`."""
    return f"""(
    SELECT * EXCLUDE (string), if(string = ' ', [], string_split(rtrim(string), ' ')) AS pieces
    FROM (SELECT *, unnest(['text', 'text_cat', 'text_con']) AS block,
                 unnest([text, text_cat, text_con]) AS string FROM {documents}))"""


def tokenize_documents(documents: str) -> str:
    """Return one row per document, `block` and `term` occurrence, excluding stop words."""
    return f"""(
    SELECT * FROM (SELECT * EXCLUDE (pieces), unnest(pieces) AS term FROM {split_documents(documents)})
    WHERE term NOT IN ({STOP_WORDS}))"""


def filter_valid_rows(table: str, labels: str) -> str:
    return f"""(SELECT * REPLACE (label::INT AS label) FROM {table}
    WHERE topic IS NOT NULL AND label IN {labels})"""


STOP_WORDS = rf"""
SELECT DISTINCT {lowercase_text("word")} AS word
FROM (SELECT unnest(regexp_extract_all(raw_text, '[^ \t\n\v\f\r]+')) AS word
      FROM stop_word_lines)"""


def build_own_rows_cte(train_table: str, labels: str) -> str:
    """Build the `own` CTE: the valid training rows of topics that have more than 20 of them."""
    return f"""
own AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS n_own
    FROM {enrich_messages(filter_valid_rows(train_table, labels))} QUALIFY n_own > 20)"""


def build_pool_selection_ctes(
    train_table: str, pool_table: str, labels: str, pool_share: float
) -> str:
    """Build the `own`, `quotas`, `profiles`, `pool`, `candidates` and `picks` CTEs."""
    return f"""{build_own_rows_cte(train_table, labels)},
quotas AS (
    SELECT topic, label, n_own, count(*) AS n_class, n_class / n_own AS class_share,
           floor(n_own * {pool_share}::DOUBLE / (1 - {pool_share}::DOUBLE))::BIGINT AS budget,
           floor(class_share * budget)::BIGINT AS quota
    FROM own GROUP BY topic, label, n_own),
profiles AS (
    SELECT topic, word, count(DISTINCT row_id) AS n_rows
    FROM (SELECT topic, row_id, unnest(string_split(categories, ' ')) AS word FROM own)
    WHERE word != '' GROUP BY ALL),
pool AS (SELECT * REPLACE (label::INT AS label) FROM {enrich_messages(pool_table)} WHERE label IN {labels}),
matches AS (
    SELECT topic, row_id, count(*) AS n
    FROM (SELECT row_id, unnest(string_split(categories, ' ')) AS word FROM pool)
    JOIN profiles USING (word) GROUP BY ALL),
candidates AS (
    SELECT topic, row_id, label, quota, coalesce(n, 0)::INT AS overlap
    FROM quotas JOIN (SELECT row_id, label FROM pool) USING (label)
    LEFT JOIN matches USING (topic, row_id)),
picks AS (
    SELECT topic, row_id, label, overlap,
           row_number() OVER (PARTITION BY topic, label ORDER BY overlap DESC, row_id) AS pick_no
    FROM candidates QUALIFY pick_no <= quota)"""


def build_corpus_ctes(
    train_table: str,
    pool_table: str,
    labels: str,
    pool_share: float,
    fold_expr: str = "ntile(10) OVER (PARTITION BY topic ORDER BY position)",
) -> str:
    """Build the CTEs from `build_pool_selection_ctes`, plus `corpus`."""
    return f"""{build_pool_selection_ctes(train_table, pool_table, labels, pool_share)},
members AS (
    SELECT topic, 'own' AS origin, row_id, topic AS source_topic, label, text, text_cat, text_con,
           [0, 0, row_id] AS rank
    FROM own UNION ALL
    SELECT picks.topic, 'borrowed', row_id, pool.topic, pool.label, text, text_cat, text_con,
           [1, pool.label, pick_no]
    FROM picks JOIN pool USING (row_id)),
corpus AS (
    SELECT topic, origin, row_id, source_topic, position, ({fold_expr})::INT AS fold,
           label + {2 if labels == ORDINAL_LABELS else 0} AS label, text, text_cat, text_con
    FROM (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY rank) AS position
          FROM members))"""


BINARY_INPUTS = ("binary_train", "binary_pool", BINARY_LABELS)
ORDINAL_INPUTS = ("ordinal_train", "ordinal_pool", ORDINAL_LABELS)
BINARY_CORPUS = build_corpus_ctes(*BINARY_INPUTS, 0.4)
ORDINAL_CORPUS = build_corpus_ctes(*ORDINAL_INPUTS, 0.3)


def compute_tfidf_weights(documents: str) -> str:
    """Compute the TF-IDF feature weights of documents keyed by `topic` and `position`."""
    return f"""(
    SELECT feature_set, topic, position, block, term, feature, count(*) AS tf, tf * idf AS weight
    FROM {tokenize_documents(documents)} JOIN features USING (topic, block, term)
    GROUP BY feature_set, topic, position, block, term, feature, idf)"""


def features(*sets: str, min_df: int = 5) -> str:
    """Build `sets`, `corpus_tokens`, `vocabulary`, `features` and `weights` from `corpus`."""
    return f"""
sets AS (SELECT unnest({list(sets)}) AS feature_set),
corpus_tokens AS (SELECT topic, position, block, term FROM {tokenize_documents("corpus")}),
vocabulary AS (
    SELECT topic, block, term,
           (row_number() OVER (PARTITION BY topic, block ORDER BY total DESC, term) - 1)::INT
               AS term_index,
           df, total, ln((m + 1) / (df + 1)) AS idf
    FROM (SELECT topic, block, term, count(DISTINCT position) AS df, count(*) AS total
          FROM corpus_tokens GROUP BY ALL)
    JOIN (SELECT topic, count(*) AS m FROM corpus GROUP BY ALL) USING (topic)
    WHERE df >= {min_df} QUALIFY term_index < 131072),
features AS (
    SELECT *, (row_number() OVER (PARTITION BY feature_set, topic ORDER BY block, term_index)
               - 1)::INT AS feature
    FROM sets JOIN vocabulary ON feature_set = block OR feature_set = 'both' AND block != 'text'),
weights AS {compute_tfidf_weights("corpus")}"""


# Models are keyed by feature set, topic and fold. `training` and `tests` list each model's rows.
CROSS_VALIDATION_SPLIT = """
training AS (
    SELECT topic, k::INT AS fold, position, label
    FROM corpus, range(1, 11) AS f(k) WHERE fold != k),
training_weights AS (FROM weights),
tests AS (SELECT topic, fold, position, origin, row_id, label FROM corpus),
test_weights AS (FROM weights)"""

FULL_TRAINING_SPLIT = """
training AS (SELECT topic, 0 AS fold, position, label FROM corpus),
training_weights AS (FROM weights)"""


def build_test_split_ctes(test_table: str, id_column: str) -> str:
    """Build the CTEs for training on the full corpus and predicting on `test_table`."""
    return f"""{FULL_TRAINING_SPLIT},
tests AS (SELECT *, 0 AS fold, {id_column} AS position FROM {enrich_messages(test_table)}),
test_weights AS {compute_tfidf_weights("tests")}"""


def naive_bayes(smoothing: float = 1) -> str:
    """Build the `priors` and `thetas` CTEs, which hold the Naive Bayes model parameters."""
    alpha = f"{smoothing}::DOUBLE"
    return f"""
priors AS (
    SELECT *, ln((n_class + {alpha}) / sum(n_class + {alpha}) OVER (PARTITION BY topic, fold)) AS log_prior,
           (row_number() OVER (PARTITION BY topic, fold ORDER BY label) - 1)::INT AS class_index
    FROM (SELECT topic, fold, label, count(*) AS n_class FROM training GROUP BY ALL)),
masses AS (
    SELECT feature_set, topic, fold, label, feature, sum(weight) AS mass
    FROM training JOIN training_weights USING (topic, position) GROUP BY ALL),
thetas AS (
    SELECT *, ln((coalesce(mass, 0) + {alpha}) / sum(coalesce(mass, 0) + {alpha})
                 OVER (PARTITION BY feature_set, topic, fold, label)) AS log_theta
    FROM priors JOIN features USING (topic)
    LEFT JOIN masses USING (feature_set, topic, fold, label, feature))"""


# Defines the `label_scores` and `bayes_predictions` CTEs.
BAYES_PREDICTIONS = """
evidence AS (
    SELECT feature_set, topic, position, label, sum(weight * log_theta) AS evidence
    FROM (SELECT topic, fold, position FROM tests) JOIN test_weights USING (topic, position)
    JOIN thetas USING (feature_set, topic, fold, feature) GROUP BY ALL),
label_scores AS (
    SELECT feature_set, topic, position, label, class_index,
           log_prior + coalesce(evidence, 0) AS score,
           max(score) OVER (PARTITION BY feature_set, topic, position) AS top
    FROM (SELECT feature_set, topic, fold, position FROM tests, sets)
    JOIN priors USING (topic, fold)
    LEFT JOIN evidence USING (feature_set, topic, position, label)),
bayes_predictions AS (
    SELECT *, 'naive_bayes' AS model FROM tests JOIN (
        SELECT feature_set, topic, position, max(top) AS score,
               min(label) FILTER (s.score >= top - 1e-9) AS prediction,
               min(class_index) FILTER (s.score >= top - 1e-9) AS class_index,
               1 / sum(exp(s.score - top)) AS confidence
        FROM label_scores AS s GROUP BY feature_set, topic, position) USING (topic, position))"""


def _build_thresholds_cte(max_bins: int | None) -> str:
    """Build `thresholds`: each feature's lowest midpoints or, with `max_bins`, its quantile ones."""
    feature_keys = "feature_set, topic, fold, feature"
    thresholds_expr = "[cut[1] FOR cut IN cuts[:31]]"
    if max_bins:
        # Each cut is [midpoint, rows below it, rows below the next midpoint, total rows].
        target = "(len(so_far) + 1) * cut[4]"
        is_closer = (
            f"abs(cut[2] * {max_bins} - {target}) < abs(cut[3] * {max_bins} - {target})"
        )
        reducer = (
            f"lambda so_far, cut: if({is_closer}, list_append(so_far, cut[1]), so_far)"
        )
        quantile_cuts = f"list_reduce(list_prepend([]::DOUBLE[], cuts), {reducer})"
        thresholds_expr = (
            f"if(len(cuts) < {max_bins}, [cut[1] FOR cut IN cuts], {quantile_cuts})"
        )
    return f"""
seen AS (
    SELECT {feature_keys}, weight, count(*) AS n
    FROM training JOIN training_weights USING (topic, position) WHERE weight > 0 GROUP BY ALL),
midpoints AS (
    SELECT {feature_keys}, [(weight + lead(weight) OVER ascending) / 2, sum(n) OVER ascending,
                       sum(n) OVER ascending + lead(n) OVER ascending,
                       sum(n) OVER (PARTITION BY {feature_keys})]::DOUBLE[] AS cut
    FROM (FROM seen UNION ALL
          SELECT {feature_keys}, 0, size - sum(n) FROM seen
          JOIN (SELECT topic, fold, count(*) AS size FROM training GROUP BY ALL) USING (topic, fold)
          GROUP BY {feature_keys}, size HAVING sum(n) < size)
    WINDOW ascending AS (PARTITION BY {feature_keys} ORDER BY weight)),
thresholds AS (
    SELECT {feature_keys}, unnest({thresholds_expr}) AS threshold
    FROM (SELECT {feature_keys}, list_sort(list(cut)) AS cuts
          FROM midpoints WHERE cut[1] IS NOT NULL GROUP BY ALL))"""


def trees(max_depth: int = 5, max_bins: int | None = None) -> str:
    """Build the decision tree `nodes` CTE by unrolling training into one set of CTEs per depth."""
    tree_keys = "feature_set, topic, fold"
    node_keys = "feature_set, topic, fold, node_id"

    def gini(counts: str) -> str:
        return f"(1 - list_sum([pow(n / list_sum({counts}), 2) FOR n IN {counts}]))"

    label_counts = (
        "["
        + ", ".join(f"count(*) FILTER (label = {label})" for label in range(5))
        + "]"
    )
    ctes = [f"""{_build_thresholds_cte(max_bins)},
rows_0 AS (SELECT *, 1 AS node_id FROM training, sets)"""]
    for depth in range(max_depth + 1):
        ctes.append(f"""
totals_{depth} AS (
    SELECT {node_keys}, count(*) AS n_rows, {label_counts} AS whole FROM rows_{depth} GROUP BY ALL),
gains_{depth} AS (
    SELECT {node_keys}, feature, threshold, {gini("whole")} - list_sum(lefts) / n_rows * {gini("lefts")}
           - list_sum(rights) / n_rows * {gini("rights")} AS gain
    FROM (SELECT *, [whole[c] - rights[c] FOR c IN range(1, 6)] AS lefts
          FROM totals_{depth} JOIN (
              SELECT {node_keys}, feature, threshold, {label_counts} AS rights
              FROM rows_{depth} JOIN training_weights USING (feature_set, topic, position)
              JOIN thresholds USING ({tree_keys}, feature)
              WHERE weight > threshold + 1e-9 AND {depth} < {max_depth}
              GROUP BY ALL) USING ({node_keys}))
    WHERE list_sum(lefts) > 0),
nodes_{depth} AS (
    SELECT {node_keys}, n_rows, (list_position(whole, list_max(whole)) - 1)::INT AS prediction,
           feature, threshold, gain
    FROM totals_{depth} LEFT JOIN (
        FROM (SELECT *, max(gain) OVER (PARTITION BY {node_keys}) AS top FROM gains_{depth})
        WHERE top > 1e-12 AND gain >= top - 1e-12
        QUALIFY row_number() OVER (PARTITION BY {node_keys} ORDER BY feature, threshold) = 1
    ) USING ({node_keys})),
rows_{depth + 1} AS (
    SELECT {tree_keys}, position, label,
           2 * node_id + (coalesce(weight, 0) > threshold + 1e-9)::INT AS node_id
    FROM rows_{depth} JOIN nodes_{depth} USING ({node_keys})
    LEFT JOIN training_weights USING (feature_set, topic, position, feature)
    WHERE threshold IS NOT NULL)""")
    all_nodes = " UNION ALL ".join(
        f"FROM nodes_{depth}" for depth in range(max_depth + 1)
    )
    return ",".join([*ctes, f"\nnodes AS ({all_nodes})"])


def build_tree_prediction_ctes(max_depth: int = 5) -> str:
    """Build the `tree_paths` (each test row's node at each `depth`) and `tree_predictions` CTEs."""
    root_query = (
        "SELECT feature_set, topic, fold, position, 1 AS node_id FROM tests, sets"
    )
    ctes = [f"\npath_0 AS ({root_query})"]
    depths = range(max_depth + 1)
    for depth in range(max_depth):
        ctes.append(f"""
path_{depth + 1} AS (
    SELECT feature_set, topic, fold, position,
           coalesce(2 * node_id + (coalesce(weight, 0) > threshold + 1e-9)::INT, node_id) AS node_id
    FROM path_{depth} JOIN nodes USING (feature_set, topic, fold, node_id)
    LEFT JOIN test_weights USING (feature_set, topic, position, feature))""")
    paths = " UNION ALL ".join(f"SELECT *, {d} AS depth FROM path_{d}" for d in depths)
    ctes.append(f"""
tree_paths AS (
    SELECT tests.*, feature_set, 'tree' AS model, depth, node_id, prediction
    FROM tests JOIN ({paths}) USING (topic, fold, position)
    JOIN nodes USING (feature_set, topic, fold, node_id)),
tree_predictions AS (FROM tree_paths WHERE depth = {max_depth})""")
    return ",".join(ctes)


def compute_binary_scores(predictions: str, group_keys: str) -> str:
    def safe_divide(numerator: str, denominator: str) -> str:
        return f"if({denominator} = 0, 0, {numerator} / ({denominator}))"

    return f"""(
    SELECT *, (tp + tn) / n_rows AS accuracy, {safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1_positive,
           ({safe_divide("tp", "tp + fp")} + {safe_divide("tn", "tn + fn")}) / 2 AS mean_precision,
           ({safe_divide("tp", "tp + fn")} + {safe_divide("tn", "tn + fp")}) / 2 AS macro_recall
    FROM (SELECT {group_keys}, count(*) AS n_rows,
                 count(*) FILTER (label = 1 AND prediction = 1) AS tp,
                 count(*) FILTER (label = 0 AND prediction = 0) AS tn,
                 count(*) FILTER (label = 0 AND prediction = 1) AS fp,
                 count(*) FILTER (label = 1 AND prediction = 0) AS fn
          FROM {predictions} GROUP BY ALL))"""


def compute_ordinal_scores(predictions: str, group_keys: str) -> str:
    return f"""(
    SELECT {group_keys}, sum(n)::BIGINT AS n_rows, sum(hits)::BIGINT AS n_right,
           sum(miss)::BIGINT AS total_error, sum(miss) / sum(n) AS micro_mae,
           sum(miss) * sum(1 / n) / 5 AS class_scaled_mae, avg(miss / n) AS macro_mae
    FROM (SELECT {group_keys}, label, count(*) AS n, count(*) FILTER (prediction = label) AS hits,
                 sum(abs(prediction - label)) AS miss
          FROM {predictions} GROUP BY ALL) GROUP BY ALL)"""


def build_binary_cv_ctes(*sets: str, min_df: int = 5, smoothing: float = 1) -> str:
    """Build the `per_fold` and `per_topic` CTEs by cross-validating Naive Bayes on `corpus`."""
    return f"""{features(*sets, min_df=min_df)}, {CROSS_VALIDATION_SPLIT},
{naive_bayes(smoothing)}, {BAYES_PREDICTIONS},
per_fold AS {compute_binary_scores("bayes_predictions", "feature_set, topic, fold")},
per_topic AS (
    SELECT feature_set, topic, sum(n_rows)::BIGINT AS n_rows, {BINARY_METRIC_MEANS}
    FROM per_fold GROUP BY ALL)"""


def build_ordinal_cv_ctes(*sets: str) -> str:
    """Build the `predictions` and `per_topic` CTEs by cross-validating both models on `corpus`."""
    return f"""{features(*sets)}, {CROSS_VALIDATION_SPLIT},
{naive_bayes()}, {BAYES_PREDICTIONS}, {trees()}, {build_tree_prediction_ctes()},
predictions AS (FROM bayes_predictions UNION ALL BY NAME FROM tree_predictions),
per_topic AS (
    SELECT feature_set, topic, model, sum(n_rows)::BIGINT AS n_rows, {ORDINAL_METRIC_MEANS}
    FROM {compute_ordinal_scores("predictions", "feature_set, model, topic, fold")} GROUP BY ALL)"""
