"""DuckDB reference queries for `borrowing`."""

from topicmood.plans import steps_sql as steps

CLASS_QUOTAS = steps.build_query(steps.BINARY_CORPUS, "SELECT * FROM quotas")

TOPIC_CATEGORY_WORDS = steps.build_query(steps.BINARY_CORPUS, "SELECT * FROM profiles")

CANDIDATES_BY_OVERLAP = steps.build_query(
    steps.BINARY_CORPUS,
    "SELECT topic, label, overlap, count(*) AS n_candidates FROM candidates GROUP BY ALL",
)

MOST_SIMILAR_ROWS = steps.build_query(
    steps.build_pool_selection_ctes(*steps.BINARY_INPUTS, 0.2), "SELECT * FROM picks"
)

BINARY_CORPUS = steps.build_query(steps.BINARY_CORPUS, "SELECT * FROM corpus")

ORDINAL_CORPUS = steps.build_query(steps.ORDINAL_CORPUS, "SELECT * FROM corpus")

SPLIT_CLASS_COUNTS = steps.build_query(
    steps.ORDINAL_CORPUS,
    """
SELECT topic, k::INT AS fold, label, count(*) FILTER (corpus.fold != k) AS n_train,
       count(*) FILTER (corpus.fold = k) AS n_test,
       count(*) FILTER (corpus.fold = k AND origin = 'borrowed') AS n_test_borrowed
FROM corpus, range(1, 11) AS f(k) GROUP BY topic, k, label""",
)

QUOTA_SHORTFALLS = steps.build_query(
    steps.ORDINAL_CORPUS,
    """
SELECT topic, label, quota, count(row_id) AS n_borrowed, quota - n_borrowed AS shortfall,
       count(*) FILTER (overlap = 0) AS n_zero_overlap, min(overlap) AS min_overlap,
       avg(overlap) AS mean_overlap
FROM quotas LEFT JOIN picks USING (topic, label) GROUP BY topic, label, quota""",
)

SOURCES_OF_BORROWED_ROWS = steps.build_query(
    steps.BINARY_CORPUS,
    """
SELECT topic, source_topic, count(*) AS n_borrowed, count(*) FILTER (n_borrowers > 1) AS n_shared,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY row_id) AS n_borrowers
      FROM corpus WHERE origin = 'borrowed')
GROUP BY topic, source_topic""",
)
