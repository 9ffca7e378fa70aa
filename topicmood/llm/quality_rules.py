"""Weakly supervised quality filtering in pure Spark SQL.

Each labelling rule votes a document good or bad, or abstains. No ground-truth labels are needed:
expectation-maximisation (EM) uses agreement between rules across the corpus to estimate each rule's
vote probabilities on good and bad documents (Dawid and Skene, 1979). Documents are then scored by
their posterior probability of being good, so failing one rule does not necessarily reject them.

Text statistics are computed in a single pass without a shuffle. The fit only uses the count of each
vote combination, of which there are at most `3 ** len(rules)`.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmood.llm.words import WORD_PATTERN
from topicmood.runtime import stash

BAD, ABSTAIN, GOOD = 0, 1, 2
# Bounds the table of vote combinations at about half a million rows.
MAX_RULES = 12

# Hard filters: texts with too few words or too many in repeated n-grams fail regardless of votes.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

SYMBOLS = "#*$%&|<>"
# The most common function words (stop words) in English, French, German and Spanish.
FUNCTION_WORDS = (
    *("the", "of", "and", "to", "a", "in", "is", "that", "for", "it", "with", "be"),
    *("de", "la", "le", "et", "les", "des", "en", "un", "une", "du", "que"),
    *("der", "die", "und", "den", "von", "zu", "das", "mit", "nicht"),
    *("el", "y", "los", "se", "del", "las", "por", "una"),
)


@dataclass(frozen=True)
class LabelingRule:
    """A rule that votes on `measure`, a SQL expression over the `compute_text_stats` columns.

    `bad` and `good` are SQL comparisons such as `> 0.1`. If neither holds, or the measure is null,
    the rule abstains.
    """

    name: str
    measure: str
    bad: str
    good: str

    def vote(self) -> Column:
        measure_sql = f"({self.measure})"
        is_bad = F.expr(f"{measure_sql} {self.bad}")
        is_good = F.expr(f"{measure_sql} {self.good}")
        return F.when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)


DEFAULT_RULES = (
    LabelingRule(
        "symbols", "try_divide(n_symbols, n_words)", bad="> 0.1", good="< 0.02"
    ),
    LabelingRule(
        "letters", "try_divide(n_non_letters, word_chars)", bad="> 0.25", good="< 0.08"
    ),
    LabelingRule(
        "capitals", "try_divide(n_capitals, word_chars)", bad="> 0.4", good="< 0.1"
    ),
    LabelingRule(
        "function_words",
        "try_divide(n_function_words, n_words)",
        bad="< 0.03",
        good="> 0.1",
    ),
    LabelingRule(
        "word_length", "try_divide(word_chars, n_words)", "NOT BETWEEN 3 AND 12", "< 7"
    ),
    LabelingRule(
        "repeats", "try_divide(n_repeat_words, n_words)", bad="> 0.2", good="< 0.05"
    ),
    LabelingRule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", bad="> 0.3", good="= 0"
    ),
    LabelingRule(
        "line_ends", "try_divide(n_closed_lines, n_lines)", bad="< 0.3", good="> 0.7"
    ),
    LabelingRule(
        "punctuation",
        "try_divide(n_punctuation_runs, n_words)",
        bad="> 0.1",
        good="< 0.02",
    ),
    LabelingRule(
        "variety", "try_divide(n_distinct_words, sqrt(n_words))", bad="< 2", good="> 4"
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """A fitted Dawid-Skene model: the class prior and each rule's per-class vote probabilities."""

    rules: tuple[LabelingRule, ...]
    good_share: float
    # The probability of each vote, indexed by class (bad, good), rule and vote.
    vote_rates: np.ndarray
    # False if EM reached the iteration limit before the vote rates converged.
    converged: bool

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        bad = (1 - self.good_share) * self.vote_rates[0]
        good = self.good_share * self.vote_rates[1]
        correct = bad[:, BAD] + good[:, GOOD]
        incorrect = bad[:, GOOD] + good[:, BAD]
        return dict(
            zip(
                (rule.name for rule in self.rules),
                (correct / (correct + incorrect)).tolist(),
            )
        )

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its votes."""
        log_odds = F.lit(float(np.log(self.good_share / (1 - self.good_share))))
        for i, log_ratios in enumerate(
            np.log(self.vote_rates[1] / self.vote_rates[0]).tolist()
        ):
            log_odds += F.lit(log_ratios)[votes[i]]
        return 1 / (1 + F.exp(-log_odds))


def score_quality(
    documents: DataFrame,
    rules: Sequence[LabelingRule] = DEFAULT_RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the `compute_text_stats` columns plus `votes`, `quality`, `base_failed` and `kept`.

    A document is kept if its posterior `quality` is at least `threshold` and it passes the hard
    filters on length and repetition (`base_failed` is false). There is one output row per input
    row, so duplicates each count towards the fit and a null `doc_id` passes through. Null and empty
    texts have no words and fail; long texts are not truncated. Columns other than `doc_id` and
    `text` are ignored, and empty input returns no rows.
    """
    votes_df = stash(compute_text_stats(documents)).withColumn(
        "votes", apply_rules(rules)
    )
    model = fit_label_model(votes_df, rules)
    failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    scored = votes_df.withColumns(
        {"quality": model.posterior(F.col("votes")), "base_failed": F.expr(failed_sql)}
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )


def compute_text_stats(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and the counts used by the rules, computed over the full `text`.

    `n_repeat_words` counts words covered by 5-grams that occur more than once in the text. Blank
    lines are ignored. `n_dup_lines` counts lines that duplicate an earlier one, and
    `n_closed_lines` counts lines with sentence-ending punctuation.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = documents.selectExpr(
        "doc_id", "coalesce(text, '') AS text"
    ).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
            # Collapse runs of lowercase letters and whitespace. The much shorter result still
            # contains every symbol, capital and punctuation mark.
            "marks": F.regexp_replace(text, r"[\p{Ll}\x20\x09-\x0D]+", " "),
        }
    )
    stats = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count("marks", F.lit(f"[{SYMBOLS}]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.expr(_repeated_word_count_sql()),
        "n_lines": F.size(lines),
        "n_closed_lines": F.size(F.filter(lines, _ends_sentence)),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_function_words": F.size(
            F.filter(words, lambda word: word.isin(*FUNCTION_WORDS))
        ),
        "n_non_letters": F.regexp_count("marks", F.lit(r"[^\p{L}\p{M} ]")),
        "n_capitals": F.regexp_count("marks", F.lit(r"\p{Lu}")),
        "n_punctuation_runs": F.regexp_count("marks", F.lit(r"[!?]{2,}|\p{Punct}{3,}")),
    }
    return tokenized.select(
        "doc_id", *[col.cast("long").alias(name) for name, col in stats.items()]
    )


def apply_rules(rules: Sequence[LabelingRule]) -> Column:
    """Return an array column of each rule's vote: `BAD`, `ABSTAIN` or `GOOD`."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be 1 to {MAX_RULES} rules, not {len(rules)}")
    return F.array(*[rule.vote() for rule in rules])


def fit_label_model(
    votes_df: DataFrame,
    rules: Sequence[LabelingRule],
    prior_weight: float = 20,
    max_iterations: int = 200,
) -> LabelModel:
    """Estimate the rules' vote rates from the `votes` column using expectation-maximisation.

    The fit is initialised and smoothed with a prior that rules are mostly correct, equivalent to
    `prior_weight` documents per class. The prior identifies which class is good and dominates on
    very small corpora. If the fit does not converge within `max_iterations`, it warns and returns a
    model with `converged=False`.
    """
    vote_patterns = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([row.votes for row in vote_patterns], int).reshape(-1, len(rules))
    counts = np.array([row["count"] for row in vote_patterns], float)
    one_hot = (votes[..., None] == np.arange(3)).reshape(len(votes), 3 * len(rules))

    prior = np.array([[[0.5, 0.2, 0.3]], [[0.05, 0.15, 0.8]]]).repeat(
        len(rules), axis=1
    )
    rates, class_probs = prior, np.array([0.5, 0.5])
    for _ in range(max_iterations):
        joint = class_probs * np.exp(one_hot @ np.log(rates).reshape(2, -1).T)
        expected_counts = counts[:, None] * joint / joint.sum(axis=1, keepdims=True)
        class_sizes = expected_counts.sum(axis=0) + prior_weight
        vote_counts = (expected_counts.T @ one_hot).reshape(
            prior.shape
        ) + prior_weight * prior
        prev_rates = rates
        rates = vote_counts / class_sizes[:, None, None]
        class_probs = class_sizes / class_sizes.sum()
        if np.abs(rates - prev_rates).max() < 1e-9:
            return LabelModel(
                tuple(rules), float(class_probs[1]), rates, converged=True
            )
    warnings.warn(
        f"the vote rates did not settle in {max_iterations} iterations", stacklevel=2
    )
    return LabelModel(tuple(rules), float(class_probs[1]), rates, converged=False)


def _ends_sentence(line: Column) -> Column:
    return F.right(F.rtrim(line, F.lit(" \t\r")), F.lit(1)).isin(*".!?\"'”»。")


def _repeated_word_count_sql() -> str:
    """Build SQL that counts `words` in repeated n-grams, sorting to avoid pairwise comparison."""
    ngrams = f"""transform(sequence(1, size(words) - {WINDOW_WORDS - 1}),
                            n -> concat_ws(' ', slice(words, n, {WINDOW_WORDS})))"""
    sorted_ngrams = """CAST(sort_array(arrays_zip(windows, sequence(1, size(windows))))
                       AS array<struct<phrase: string, start: int>>)"""
    is_duplicate = "w.phrase <=> get(sorted, n - 1).phrase OR w.phrase <=> get(sorted, n + 1).phrase"
    starts = f"sort_array(filter(sorted, (w, n) -> {is_duplicate}).start)"
    span_lengths = f"transform(starts, (start, n) -> least(get(starts, n + 1) - start, {WINDOW_WORDS}))"
    n_covered = f"aggregate({span_lengths}, 0, (total, gain) -> total + gain)"
    count_sql = _let_binding_sql(
        "sorted", sorted_ngrams, _let_binding_sql("starts", starts, n_covered)
    )
    guarded_sql = f"if(size(array_distinct(windows)) = size(windows), 0, {count_sql})"
    return f"if(size(words) <= {WINDOW_WORDS}, 0, {_let_binding_sql('windows', ngrams, guarded_sql)})"


def _let_binding_sql(name: str, value: str, body: str) -> str:
    """Build SQL that binds `name` to `value` within `body`, evaluating `value` once per row."""
    return f"transform(array({value}), {name} -> {body})[0]"
