"""DuckDB reference queries for `vocabularies`."""

from topicmood.plans import steps_sql as steps

_BINARY_FEATURE_CTES = (
    f"{steps.BINARY_CORPUS}, {steps.features(*steps.ALL_FEATURE_SETS)}"
)

MESSAGE_TOKENS = f"""
SELECT row_id, block, len(pieces)::INT AS n_pieces,
       [piece FOR piece IN pieces IF NOT list_contains(stop_words, piece)] AS tokens
FROM {steps.split_documents(steps.enrich_messages("binary_train"))},
     (SELECT coalesce(list(word), []) AS stop_words FROM ({steps.STOP_WORDS}))"""

VOCABULARIES = steps.build_query(_BINARY_FEATURE_CTES, "SELECT * FROM vocabulary")

TERM_WEIGHTS = steps.build_query(
    _BINARY_FEATURE_CTES,
    """
SELECT topic, origin, row_id, block, term, tf, weight
FROM corpus JOIN weights USING (topic, position) WHERE feature_set = block""",
)

FEATURE_VECTORS = steps.build_query(
    _BINARY_FEATURE_CTES,
    """
SELECT feature_set, topic, origin, row_id, coalesce(n, 0)::INT AS n_features,
       coalesce(indices, []) AS indices, coalesce(vector, []) AS weights
FROM (FROM corpus, sets)
LEFT JOIN (SELECT feature_set, topic, count(*) AS n FROM features GROUP BY ALL)
    USING (feature_set, topic)
LEFT JOIN (SELECT feature_set, topic, position, list(feature ORDER BY feature) AS indices,
                  list(weight ORDER BY feature) AS vector FROM weights GROUP BY ALL)
    USING (feature_set, topic, position)""",
)

VOCABULARY_COVERAGE = steps.build_query(
    steps.ORDINAL_CORPUS,
    steps.features("text", "text_cat", "text_con"),
    """
SELECT topic, block, count(DISTINCT position) AS n_rows, count(term) AS n_tokens,
       count(DISTINCT term) AS n_terms, count(DISTINCT term_index) AS vocabulary_size,
       count(term_index) AS n_covered_tokens,
       n_rows - count(DISTINCT position) FILTER (term_index IS NOT NULL) AS n_rows_uncovered
FROM (SELECT topic, position, feature_set AS block FROM corpus, sets)
LEFT JOIN corpus_tokens USING (topic, position, block)
LEFT JOIN vocabulary USING (topic, block, term) GROUP BY topic, block""",
)

# Exact counts for validating the two approximate reports.
DISTINCT_TERMS = steps.build_query(
    steps.build_own_rows_cte("ordinal_train", steps.ORDINAL_LABELS),
    f"""
SELECT topic, block, count(term) AS n_tokens, count(DISTINCT term) AS n_terms
FROM (SELECT DISTINCT topic, block FROM {steps.split_documents("own")})
LEFT JOIN {steps.tokenize_documents("own")} USING (topic, block) GROUP BY ALL""",
)

TERM_TOTALS_BY_LABEL = f"""
SELECT label, term, count(*) AS total, (sum(count(*)) OVER (PARTITION BY label))::BIGINT AS n_tokens
FROM {steps.tokenize_documents(steps.enrich_messages("ordinal_train"))}
WHERE block = 'text' AND label BETWEEN -2 AND 2 GROUP BY label, term"""
