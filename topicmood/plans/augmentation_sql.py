"""DuckDB reference queries for `augmentation`."""

from topicmood.plans import steps_sql as steps
from topicmood.plans.preparation_sql import POLAR_MESSAGES

KEY_WORDS = r"""
SELECT row_id, regexp_extract_all(coalesce(key_phrases, ''), '[^, \t\n\v\f\r]+') AS words,
       len(words)::INT AS n_words
FROM message_phrases"""

KEY_WORD_SUBSETS = f"""
SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY len(places), places))::INT
           AS subset_no,
       len(places)::INT AS subset_size, list_select(words, places) AS words
FROM (SELECT *, [p FOR p IN range(1, n_words + 1) IF (mask >> (p - 1)) & 1 = 1] AS places
      FROM (SELECT *, unnest(range(1, 1 << n_words)) AS mask
            FROM ({KEY_WORDS}) WHERE n_words <= 16))"""

MESSAGE_VARIANTS = f"""
SELECT row_id, subset_no AS variant_no, topic, polarity,
       {steps.clean_text("coalesce(text, '') || ' ' || array_to_string(words, ' ')")} AS variant
FROM ({POLAR_MESSAGES}) JOIN ({KEY_WORD_SUBSETS}) USING (row_id)"""

_ORIGINAL_MESSAGES = f"""(
SELECT *, list_position(['negative', 'positive'], polarity) - 1 AS label,
       '' AS categories, '' AS concepts
FROM ({POLAR_MESSAGES}))"""


def _accuracy_query(include_variants: bool) -> str:
    return steps.build_query(
        steps.build_corpus_ctes(
            _ORIGINAL_MESSAGES, _ORIGINAL_MESSAGES, steps.BINARY_LABELS, 0
        ),
        steps.features("text"),
        f"""
examples AS (
    SELECT topic, position, fold, label, text, text_cat, text_con FROM corpus UNION ALL
    SELECT topic, -row_number() OVER (ORDER BY row_id, variant_no), fold, label, variant, '', ''
    FROM corpus JOIN ({MESSAGE_VARIANTS}) USING (topic, row_id) WHERE {include_variants}),
training AS (
    SELECT topic, k AS fold, position, label FROM examples, range(1, 11) AS f(k) WHERE fold != k),
training_weights AS {steps.compute_tfidf_weights("examples")},
tests AS (FROM corpus),
test_weights AS (FROM weights)""",
        steps.naive_bayes(),
        steps.BAYES_PREDICTIONS,
        f"""
SELECT topic, sum(n_rows)::BIGINT AS n_rows, n_variants, avg(accuracy) AS accuracy
FROM {steps.compute_binary_scores("bayes_predictions", "topic, fold")}
JOIN (SELECT topic, count(*) FILTER (position < 0) AS n_variants FROM examples GROUP BY ALL)
USING (topic) GROUP BY ALL""",
    )


AUGMENTATION_ACCURACIES = f"""
SELECT topic, plain.n_rows, augmented.n_variants, plain.accuracy AS plain_accuracy,
       augmented.accuracy AS augmented_accuracy
FROM ({_accuracy_query(False)}) AS plain JOIN ({_accuracy_query(True)}) AS augmented USING (topic)"""
