"""Collocation extraction: find frequent phrases whose parts rarely occur separately.

Splitting a phrase at a word boundary gives a left and a right subphrase. The split's score is the
squared phrase count divided by the product of the two subphrase counts, in integer millionths. A
phrase's score is the minimum over its splits. All counts are exact and come from
`find_frequent_phrases`.

Only `lang` and `text` are read, so other columns may have any names. Each language is processed
separately. A null `lang` is treated as 'und' and a null text as empty. Texts are never truncated,
and duplicate rows are each counted. Input that is empty or has no frequent phrases produces no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmood.llm.frequent_phrases import find_frequent_phrases
from topicmood.llm.tasks import compute_shard_count
from topicmood.operators.lookup import LookupTable, salted_join
from topicmood.operators.ordering import top_n_per_group, number_rows
from topicmood.runtime import ScratchSpace, stash

SCORE_UNIT = 1_000_000
# Approximate number of phrases per shard in the top-N pass that precedes the final ranking.
HEAT_PHRASES = 2**20

_PHRASE_KEY = ["lang", "phrase"]


@dataclass(frozen=True)
class Collocations:
    """Extracts phrases of 2 to `max_words` words that occur at least `min_count` times.

    A phrase is excluded as a fragment if a longer frequent phrase accounts for at least
    `fragment_percent` percent of its occurrences. The longer phrase may itself be a fragment.
    """

    min_count: int = 10
    max_words: int = 3
    fragment_percent: int = 50

    def __post_init__(self) -> None:
        if self.max_words < 2:
            raise ValueError(
                f"a collocation has two words or more, not {self.max_words}"
            )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return the `lang`, `phrase`, `count` and `score` of every collocation.

        `lang_words` is the language's total word count. `left_count` and `right_count` come from
        the lowest-scoring split, with ties resolved to the leftmost one.
        """
        with ScratchSpace(documents.sparkSession) as scratch:
            return stash(self._score(documents, scratch))

    def best(self, documents: DataFrame, limit: int) -> DataFrame:
        """Return the top `limit` rows of `score` for each language, with a 1-based `rank`.

        Rows are ranked by score descending, then count descending, then phrase in byte order.
        """
        order_by = [F.desc("score"), F.desc("count"), "phrase"]
        with ScratchSpace(documents.sparkSession) as scratch:
            scored_df = scratch.stash(self._score(documents, scratch))
            n_shards = compute_shard_count(
                scored_df.sparkSession, scored_df.count(), HEAT_PHRASES
            )
            sharded_df = scored_df.withColumn(
                "heat", F.pmod(F.xxhash64("phrase"), F.lit(n_shards))
            )
            candidates_df = top_n_per_group(
                sharded_df, ["lang", "heat"], order_by, limit, "rank"
            ).drop("heat", "rank")
            return stash(
                number_rows(candidates_df, ["lang"], order_by, "rank").filter(
                    f"rank <= {limit}"
                )
            )

    def _score(self, documents: DataFrame, scratch: ScratchSpace) -> DataFrame:
        counts = scratch.stash(
            find_frequent_phrases(documents, self.min_count, self.max_words)
        )
        scored_df = _find_weakest_splits(counts).join(
            _max_superphrase_counts(counts).hint("merge"), _PHRASE_KEY, "left"
        )
        non_fragments_df = scored_df.filter(
            f"longer IS NULL OR 100 * longer < {self.fragment_percent} * count"
        )
        lang_totals_df = counts.filter("n_words = 0").selectExpr(
            "lang", "count AS lang_words"
        )
        return LookupTable(lang_totals_df, ["lang"]).join(
            non_fragments_df.drop("longer"), spread_by=["phrase"]
        )


def _find_weakest_splits(counts: DataFrame) -> DataFrame:
    """Find each phrase's lowest-scoring split. Its subphrases are frequent too, so are in `counts`."""
    splits_df = counts.filter("n_words > 1").selectExpr(
        "*", "explode(sequence(1, n_words - 1)) AS cut"
    )
    left, right = (
        f"substring_index(phrase, ' ', {n})" for n in ("cut", "cut - n_words")
    )
    subphrases_df = splits_df.selectExpr(
        *_PHRASE_KEY,
        "count",
        "cut",
        f"stack(2, true, {left}, false, {right}) AS (is_left, side)",
    )
    subphrase_counts_df = counts.selectExpr(
        "lang", "phrase AS side", "count AS side_count"
    )
    # Salt the join to handle skew: a common word is a subphrase of a very large number of phrases.
    joined_df = salted_join(
        subphrases_df, subphrase_counts_df, ["lang", "side"], spread_by=["phrase"]
    )
    split_counts_df = (
        joined_df.repartition(*_PHRASE_KEY)
        .groupBy(*_PHRASE_KEY, "count", "cut")
        .agg(
            F.expr("max(if(is_left, side_count, NULL)) AS left_count"),
            F.expr("max(if(is_left, NULL, side_count)) AS right_count"),
        )
    )
    scored_df = split_counts_df.withColumn(
        "score", split_score("count", "left_count", "right_count")
    )
    weakest_split = F.min(
        F.struct("score", "cut", "count", "left_count", "right_count")
    ).alias("weakest")
    return (
        scored_df.groupBy(_PHRASE_KEY)
        .agg(weakest_split)
        .select(*_PHRASE_KEY, "weakest.*")
        .drop("cut")
    )


def split_score(count: str, left: str, right: str) -> Column:
    """Compute a split's score from three count columns, exactly even if products exceed 64 bits."""
    count, left, right = (
        f"CAST({name} AS decimal(19, 0))" for name in (count, left, right)
    )
    return F.expr(f"({count} * {count} * {SCORE_UNIT}) div ({left} * {right})")


def _max_superphrase_counts(counts: DataFrame) -> DataFrame:
    """For each phrase contained in longer frequent phrases, return their max count as `longer`."""
    superphrases_df = counts.filter("n_words > 2").selectExpr(
        "*",
        "split(phrase, ' ') AS words",
        "explode(sequence(2, n_words - 1)) AS length",
    )
    spans_df = superphrases_df.withColumn(
        "start", F.expr("explode(sequence(1, n_words - length + 1))")
    )
    subphrases_df = spans_df.withColumn(
        "phrase", F.expr("array_join(slice(words, start, length), ' ')")
    )
    return subphrases_df.groupBy(_PHRASE_KEY).agg(F.max("count").alias("longer"))
