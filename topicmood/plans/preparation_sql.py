"""DuckDB SQL reference queries for the `preparation` plans."""

from topicmood.plans import steps_sql as steps

STOP_WORDS = steps.STOP_WORDS

CLEANED_TEXTS = (
    f"SELECT row_id, {steps.clean_text('text')} AS cleaned FROM ordinal_train"
)

ENRICHED_TEXTS = f"""
SELECT * EXCLUDE (message_id, topic, label) FROM {steps.enrich_messages("ordinal_pool")}"""

POLAR_MESSAGES = """
SELECT * FROM polar_messages
WHERE text IS DISTINCT FROM 'Not Available' AND polarity IS DISTINCT FROM 'neutral'"""

ROWS_OF_FREQUENT_TOPICS = f"""
SELECT task, row_id, topic, label, count(*) OVER (PARTITION BY task, topic) AS n_own
FROM (SELECT 'binary' AS task, * FROM {steps.filter_valid_rows("binary_train", steps.BINARY_LABELS)} UNION ALL
      SELECT 'ordinal', * FROM {steps.filter_valid_rows("ordinal_train", steps.ORDINAL_LABELS)})
QUALIFY n_own > 20"""

PREPARED_POOL = (
    f"SELECT * FROM {steps.enrich_messages('binary_pool')} WHERE isfinite(label)"
)

TOPIC_SIZES = """
SELECT topic, row_number() OVER (ORDER BY topic) AS topic_no, count(*) AS n_rows,
       count(*) FILTER (label BETWEEN -2 AND 2) AS n_usable, n_usable > 20 AS kept,
       count(*) OVER () AS n_topics
FROM ordinal_train WHERE topic IS NOT NULL GROUP BY topic"""

LARGEST_TOPIC = """
SELECT row_id, row_number() OVER (ORDER BY row_id) AS position, * EXCLUDE (row_id)
FROM ordinal_train WHERE topic = (
    SELECT topic FROM ordinal_train WHERE topic IS NOT NULL
    GROUP BY topic ORDER BY count(*) DESC, topic LIMIT 1)"""

TABLE_PROFILES = " UNION ALL ".join(
    f"""
SELECT '{scale}_{role}' AS table_name, * FROM (
    SELECT count(*) AS n_rows, count(*) - count(topic) AS n_null_topic,
           count(*) - count(*) FILTER (label IN {labels}) AS n_bad_label,
           count(*) FILTER (text = '') AS n_no_text,
           count(*) FILTER (categories = '') AS n_no_categories,
           count(*) FILTER (concepts = '') AS n_no_concepts
    FROM {steps.enrich_messages(f"{scale}_{role}")}), (
    SELECT count(*) FILTER (n > 1) AS n_repeated, count(*) FILTER (n_labels > 1) AS n_conflicting
    FROM (SELECT count(*) AS n, count(DISTINCT label) FILTER (label IN {labels}) AS n_labels
          FROM {scale}_{role} WHERE message_id IS NOT NULL AND topic IS NOT NULL
          GROUP BY message_id, topic))"""
    for scale, labels in (
        ("binary", steps.BINARY_LABELS),
        ("ordinal", steps.ORDINAL_LABELS),
    )
    for role in ("train", "pool")
)
