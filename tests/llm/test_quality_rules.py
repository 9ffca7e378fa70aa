from collections import Counter
from math import prod

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_low_quality_text,
    make_random_text,
    make_sentences,
    table,
    words_of,
)
from topicmood.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    DEFAULT_RULES,
    fit_label_model,
    score_quality,
    compute_text_stats,
)

ROWS = [
    *((n, make_sentences(n, 3 + n % 9)) for n in range(200)),
    *((n, make_low_quality_text(n)) for n in range(200, 240)),
    (300, make_sentences(0, 8).replace(".", "")),
    (301, "same line\n\n \nsame line\nsame line \n \nsame line\n<a> & 5% #1 *|$"),
    (302, "a a a a a a"),
    (303, make_random_text(1, 40, vocabulary=2)),
    (304, make_random_text(2, 30_000, vocabulary=12)),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def judged(spark):
    return score_quality(table(spark, ROWS)).collect()


def test_text_stats_match_python_reference(judged):
    assert Counter(row.doc_id for row in judged) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    for row in judged:
        text = dict(ROWS)[row.doc_id] or ""
        words, lines = words_of(text), [
            line for line in text.split("\n") if words_of(line)
        ]
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        counts = Counter(ngrams)
        repeated_positions = {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(5)
        }
        assert (row.n_words, row.word_chars) == (len(words), len("".join(words)))
        assert row.n_symbols == sum(character in "#*$%&|<>" for character in text)
        assert (row.n_dup_lines, row.n_repeat_words) == (
            len(lines) - len({*lines}),
            len(repeated_positions),
        )
        assert row.base_failed == (
            len(words) < 10 or 5 * len(repeated_positions) > len(words)
        )
        assert row.kept == (not row.base_failed and row.quality >= 0.5)


def reference_posteriors(all_votes, prior_strength=20):
    """Compute posteriors with per-document expectation-maximisation, using vote rates per class and rule."""
    priors = [(0.5, 0.2, 0.3), (0.05, 0.15, 0.8)]
    rates, class_sizes = [[prior] * len(DEFAULT_RULES) for prior in priors], [1, 1]
    for _ in range(200):
        vote_counts = [
            [[prior_strength * rate for rate in prior] for _ in DEFAULT_RULES]
            for prior in priors
        ]
        posteriors = []
        for votes in all_votes:
            joint = [
                class_sizes[c]
                * prod(rule_rates[v] for rule_rates, v in zip(rates[c], votes))
                for c in (0, 1)
            ]
            posteriors.append(joint[1] / sum(joint))
            for c in (0, 1):
                for rule_counts, vote in zip(vote_counts[c], votes):
                    rule_counts[vote] += joint[c] / sum(joint)
        class_sizes = [sum(vote_counts[c][0]) for c in (0, 1)]
        rates = [
            [
                [n / class_sizes[c] for n in rule_counts]
                for rule_counts in vote_counts[c]
            ]
            for c in (0, 1)
        ]
    return posteriors


def test_quality_scores_match_reference_expectation_maximisation(judged):
    for row, posterior in zip(
        judged, reference_posteriors([row.votes for row in judged])
    ):
        assert row.quality == pytest.approx(posterior, abs=1e-6)
        assert row.kept == (not row.base_failed and posterior >= 0.5)


def test_fit_warns_when_not_converged(spark, judged):
    votes_df = spark.createDataFrame(
        [(row.votes,) for row in judged], "votes array<int>"
    )
    assert fit_label_model(votes_df, DEFAULT_RULES).converged
    with pytest.warns(UserWarning, match="did not settle in 2 iterations"):
        assert not fit_label_model(votes_df, DEFAULT_RULES, max_iterations=2).converged


def test_keeps_prose_and_drops_low_quality_text(judged):
    kept_ids = {row.doc_id for row in judged if row.kept}
    assert kept_ids >= {*range(200)} and kept_ids.isdisjoint(range(200, 240))


def test_single_failed_rule_does_not_reject_document(judged):
    (without_full_stops,) = [row for row in judged if row.doc_id == 300]
    assert BAD in without_full_stops.votes and without_full_stops.kept


def test_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    is_good = rng.random((8000, 1)) < 0.7
    votes = np.where((rng.random((8000, 5)) < accuracies) == is_good, GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    votes_df = spark.createDataFrame(
        [(row,) for row in votes.tolist()], "votes array<int>"
    )
    model = fit_label_model(votes_df, DEFAULT_RULES[:5])
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert [*model.accuracies().values()] == pytest.approx(accuracies, abs=0.03)


def test_text_stats_plan_has_no_shuffle_or_python_udf(spark, capsys):
    compute_text_stats(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_empty_input_returns_no_rows(spark):
    assert score_quality(table(spark, [])).collect() == []
