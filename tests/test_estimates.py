import math
from collections import defaultdict

import numpy as np
import pytest

from tests.compare import assert_same_rows, run_sql_as_dicts
from topicmood.operators.estimates import (
    bootstrap_mean_intervals,
    distinct_terms,
    frequent_terms,
)
from topicmood.plans import analysis, scoring, scoring_sql, steps_sql, vocabularies
from topicmood.plans.vocabularies_sql import DISTINCT_TERMS, TERM_TOTALS_BY_LABEL


def test_distinct_term_estimates_are_within_five_percent(spark, data_dir):
    exact_by_key = {
        (r["topic"], r["block"]): r for r in run_sql_as_dicts(DISTINCT_TERMS, data_dir)
    }
    estimates = vocabularies.approx_distinct_terms(spark, data_dir).collect()
    assert len(estimates) == len(exact_by_key) > 0
    for row in estimates:
        expected = exact_by_key[row.topic, row.block]
        assert row.n_tokens == expected["n_tokens"]
        assert row.approx_terms == pytest.approx(expected["n_terms"], rel=0.05, abs=2)


def test_distinct_terms_counts_empty_strings_and_ignores_nulls(spark):
    tokens_df = spark.createDataFrame(
        [("a", ""), ("a", ""), ("b", None)], "name string, term string"
    )
    assert_same_rows(distinct_terms(tokens_df, ["name"]), [("a", 2, 1), ("b", 0, 0)])


def test_finds_all_frequent_terms_and_excludes_rare_terms(spark, data_dir):
    estimates = vocabularies.approx_frequent_terms(spark, data_dir).collect()
    estimates_by_key = {(row.label, row.term): row for row in estimates}
    assert estimates_by_key
    for expected in run_sql_as_dicts(TERM_TOTALS_BY_LABEL, data_dir):
        row = estimates_by_key.pop((expected["label"], expected["term"]), None)
        share = expected["total"] / expected["n_tokens"]
        assert share >= 0.001 if row else share < 0.002
        if row:
            assert row.n_tokens == expected["n_tokens"]
            assert abs(row.approx_total - expected["total"]) <= 0.001 * row.n_tokens
    assert not estimates_by_key


def test_sketches_stay_accurate_with_far_more_terms_than_counters(spark):
    term_expr = "CASE WHEN id % 500 = 0 THEN '' WHEN id % 1250 = 1 THEN 'rare' ELSE string(id) END"
    tokens_df = spark.range(500_000).selectExpr(f"{term_expr} AS term")
    (frequent_row,) = frequent_terms(tokens_df, [], min_share=0.002).collect()
    assert frequent_row.term == "" and abs(frequent_row.approx_total - 1000) <= 250
    assert distinct_terms(tokens_df, []).first().approx_terms == pytest.approx(
        498_602, rel=0.05
    )


def test_confidence_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    confidences = defaultdict(list)
    for row in run_sql_as_dicts(
        f"FROM ({scoring_sql.BINARY_FEED_PREDICTIONS}) WHERE prediction >= 0", data_dir
    ):
        confidences[row["topic"]].append(row["confidence"])
    estimates = scoring.approx_confidence_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(confidences) > 0
    for row in estimates:
        values = sorted(confidences[row.topic])
        n = row.n_scored
        min_rank = max(1, math.floor((row.percent - 1) / 100 * n))
        max_rank = min(n, math.ceil((row.percent + 1) / 100 * n))
        assert n == len(values)
        assert (
            values[min_rank - 1] - 1e-6 <= row.confidence <= values[max_rank - 1] + 1e-6
        )


def test_bootstrap_intervals_match_reference_with_more_resamples(spark, data_dir):
    sql = steps_sql.build_query(
        steps_sql.BINARY_CORPUS,
        steps_sql.build_binary_cv_ctes(*steps_sql.ALL_FEATURE_SETS),
        "SELECT feature_set, list(accuracy ORDER BY topic) AS each FROM per_topic GROUP BY ALL",
    )
    accuracies = {
        row["feature_set"]: row["each"] for row in run_sql_as_dicts(sql, data_dir)
    }
    intervals = analysis.bootstrap_accuracy_interval(spark, data_dir).collect()
    assert len(intervals) == 4
    for row in intervals:
        topic_accuracies = accuracies[row.feature_set]
        means = (
            np.random.default_rng(0)
            .choice(topic_accuracies, (100_000, len(topic_accuracies)))
            .mean(axis=1)
        )
        assert (row.n_topics, row.accuracy) == (
            len(topic_accuracies),
            pytest.approx(np.mean(topic_accuracies)),
        )
        assert np.quantile(means, 0.01) <= row.ci_low <= np.quantile(means, 0.045)
        assert np.quantile(means, 0.955) <= row.ci_high <= np.quantile(means, 0.99)


def test_bootstrap_is_deterministic_and_exact_for_single_row(spark):
    df = spark.range(30).selectExpr("id", "sqrt(id + 4) AS value")
    intervals_df = bootstrap_mean_intervals(df, "id", ["value"])
    assert_same_rows(
        intervals_df, bootstrap_mean_intervals(df.repartition(3), "id", ["value"])
    )
    assert_same_rows(
        bootstrap_mean_intervals(df.filter("id = 0"), "id", ["value"]),
        [("value", 2.0, 2.0)],
    )
