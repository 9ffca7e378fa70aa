"""DuckDB reference queries for `analysis`."""

from topicmood.plans import steps_sql as steps

CONFUSION_MATRICES = steps.build_query(
    steps.ORDINAL_CORPUS,
    steps.build_ordinal_cv_ctes("both"),
    """
SELECT model, origin, label::INT AS label, prediction::INT AS prediction, count(topic) AS n_rows,
       count(topic) / nullif(sum(count(topic)) OVER (PARTITION BY model, origin, label), 0) AS share
FROM (FROM unnest(['naive_bayes', 'tree']) AS m(model), unnest(['own', 'borrowed']) AS o(origin),
           range(5) AS l(label), range(5) AS p(prediction)) AS cells
LEFT JOIN predictions USING (model, origin, label, prediction)
GROUP BY model, origin, cells.label, cells.prediction""",
)

BEST_SETUPS = steps.build_query(
    steps.ORDINAL_CORPUS,
    steps.build_ordinal_cv_ctes(*steps.ALL_FEATURE_SETS),
    f"""
SELECT topic, feature_set, model, micro_mae, baseline_mae
FROM per_topic JOIN (
    SELECT topic, min(micro_mae) AS lowest,
           max(micro_mae) FILTER (feature_set = 'text' AND model = 'naive_bayes') AS baseline_mae
    FROM per_topic GROUP BY ALL) USING (topic)
WHERE micro_mae <= lowest + 1e-9
QUALIFY 1 = row_number() OVER (
    PARTITION BY topic ORDER BY list_position({list(steps.ALL_FEATURE_SETS)}, feature_set), model)""",
)

FEATURE_SET_GAINS = steps.build_query(
    steps.BINARY_CORPUS,
    steps.build_binary_cv_ctes(*steps.ALL_FEATURE_SETS),
    """
gains AS (
    SELECT rich.feature_set, rich.accuracy - plain.accuracy AS raw,
           if(abs(raw) <= 1e-9, 0, raw) AS gain
    FROM per_topic AS rich JOIN per_topic AS plain USING (topic)
    WHERE plain.feature_set = 'text' AND rich.feature_set != 'text')""",
    """
SELECT * REPLACE (if(abs(mean_gain) <= 1e-9, 0, mean_gain) AS mean_gain,
                  if(std_error <= 1e-9, 0, std_error) AS std_error)
FROM (SELECT feature_set, count(*) FILTER (gain > 0) AS n_better,
             count(*) FILTER (gain = 0) AS n_equal, count(*) FILTER (gain < 0) AS n_worse,
             avg(gain) AS mean_gain, stddev_samp(gain) / sqrt(count(*)) AS std_error
      FROM gains GROUP BY ALL)""",
)

CONFIDENT_ERRORS = steps.build_query(
    steps.BINARY_CORPUS,
    steps.build_binary_cv_ctes("both"),
    """
errors AS (
    SELECT topic, row_id, label, prediction, given.score - actual.score AS ahead,
           if(ahead < 1e-9, 0, ahead) AS margin
    FROM bayes_predictions AS given JOIN label_scores AS actual USING (topic, position, label)
    WHERE origin = 'own' AND prediction != label)""",
    """
SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY round(margin, 6) DESC, row_id))::INT
           AS place,
       row_id, label, prediction, margin, text
FROM errors JOIN (SELECT row_id, text FROM binary_train) USING (row_id) QUALIFY place <= 5""",
)
