"""Mix corpus sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 1.4 times its size contributes one full copy of every document, plus a
sample for the remaining 0.4. Each document's inclusion probability is proportional to its priority
and capped at 1, where it is always selected. The rest are ranked by random odds divided by
inclusion odds, and the lowest ranks are sampled. The sample size is fixed in advance, in words, so
a source deviates from its target by at most half a document.

No source is fully sorted or collected into a single task: a histogram of the ranks identifies the
bin that contains each sample's cutoff, and only that bin is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmood.llm.sidecars import map_side_join
from topicmood.llm.words import WORD_PATTERN
from topicmood.operators.lookup import LookupTable
from topicmood.operators.ordering import number_rows, running_sums
from topicmood.runtime import ScratchSpace, stash, union_all

# Quantization granularity: priority levels per doubling, and histogram bins per unit of log rank.
PRIORITY_LEVELS = 4
RANK_BINS = 64

# Join keys can't be null, so map each source to a non-null key that sorts the null source last.
_STRATUM_EXPR = "coalesce(concat('+', source), '-') AS stratum"
_IDENTITY_EXPR = "unhex(md5(to_json(struct(doc_id, source, xxhash64(text)))))"


class CorpusMix:
    """Precomputed document sizes and priorities for sampling a weighted mix of sources.

    Size is a text's word count. `priority` is a positive expression over the document columns and
    `size`; higher values make a document more likely to be sampled. It defaults to the fourth root
    of the size, which mildly favours full texts over fragments. Null or invalid values count as 1.

    Null and empty texts have size 0 and are never sampled. A null source is treated like any other
    source. Rows with the same `doc_id`, `source` and `text` are all counted and sampled together.
    Rank ties are broken by a hash of those three columns, so a null `doc_id` is safe and results
    are deterministic. Long texts are never truncated, and other columns are passed through
    regardless of their names.
    """

    def __init__(self, documents: DataFrame, priority: Column | None = None) -> None:
        self._documents = documents
        size = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
        priority = F.pow("size", 0.25) if priority is None else priority.cast("double")
        is_valid = (priority > 0) & (priority < float("inf"))
        level = F.when(is_valid, F.round(F.log2(priority) * PRIORITY_LEVELS)).otherwise(
            0
        )
        self._rows = stash(
            documents.withColumn("size", size).select(
                "doc_id",
                "source",
                "size",
                F.expr(_STRATUM_EXPR),
                F.expr(_IDENTITY_EXPR).alias("identity"),
                F.pow(F.lit(2), level / PRIORITY_LEVELS).alias("priority"),
            )
        )

    def cyclic_weights(self, pattern: Sequence[float]) -> DataFrame:
        """Assign each `source` a `weight` by cycling through `pattern`, in order, nulls last."""
        sources = self._rows.select("source", "stratum").distinct()
        sources = number_rows(sources, [], ["stratum"], "n")
        weight = F.lit([float(w) for w in pattern])[
            ((F.col("n") - 1) % len(pattern)).cast("int")
        ]
        return sources.select("source", weight.alias("weight"))

    def draw(
        self,
        weights: DataFrame,
        share: float = 1.0,
        max_copies: float = 2.0,
        seed: int = 0,
    ) -> DataFrame:
        """Sample the mix and return each input row's number of `copies` and words `taken`.

        The budget is `share` of the total word count, split by each source's `weight` in `weights`
        (0 if missing). A `target` is capped at `max_copies` times the `source_size`, and the excess
        is redistributed to the other sources by weight. `inclusion` is the row's probability of an
        extra copy beyond the full copies of its source. Empty input returns no rows.
        """
        if share < 0 or max_copies <= 0:
            raise ValueError("share can't be negative, and max_copies must be positive")
        with ScratchSpace(self._rows.sparkSession) as scratch:
            levels = self._rows.groupBy("stratum", "priority").agg(
                F.sum("size").alias("words")
            )
            levels = scratch.stash(levels)
            targets = LookupTable(
                _compute_source_targets(levels, weights, share, max_copies), ["stratum"]
            )
            inclusion_probs = LookupTable(
                _compute_inclusion_probabilities(targets.join(levels)),
                ["stratum", "priority"],
            )
            rows = inclusion_probs.join(self._rows, spread_by=["identity"])
            sampled = _with_is_sampled(rows.withColumn("rank", _log_rank(seed)))
            copies = F.expr("if(size = 0, 0, int(whole_copies) + int(is_sampled))")
            return stash(
                sampled.withColumn("copies", copies).selectExpr(
                    *(
                        "doc_id",
                        "size",
                        "source_size",
                        "target",
                        "copies * size AS taken",
                    ),
                    *("source", "copies", "inclusion", "rank", "identity"),
                )
            )

    def apply(self, sample: DataFrame) -> DataFrame:
        """Repeat each full document row by its `copies` from `draw`, without shuffling it."""
        copy_counts = (
            sample.filter("copies > 0")
            .groupBy("identity")
            .agg(F.max("copies").alias("copies"))
        )
        rows = self._documents.selectExpr(
            "struct(*) AS document", f"{_IDENTITY_EXPR} AS identity"
        )
        joined = map_side_join(rows, LookupTable(copy_counts, ["identity"]))
        return joined.selectExpr("inline(array_repeat(document, copies))")


def _compute_source_targets(
    levels: DataFrame, weights: DataFrame, share: float, max_copies: float
) -> DataFrame:
    """Allocate targets by water-filling: each source's weight times a common level, capped."""
    sizes = levels.groupBy("stratum").agg(F.sum("words").alias("source_size"))
    source_weights = weights.filter("weight > 0").selectExpr(
        _STRATUM_EXPR, "double(weight)"
    )
    source_weights = source_weights.groupBy("stratum").agg(
        F.sum("weight").alias("weight")
    )
    sources = sizes.join(source_weights, "stratum", "left").fillna({"weight": 0.0})
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    saturation_order = [F.try_divide(cap, weight).asc_nulls_last(), "stratum"]
    cumulative = running_sums(sources, [], saturation_order, caps=cap, weights=weight)
    total_words, total_weight = cumulative.agg(
        F.sum("source_size"), F.max("weights")
    ).first()

    # Each source gives a candidate level, assuming all preceding sources are at their caps.
    # The true level is the maximum.
    remaining_words = share * (total_words or 0) - (F.col("caps") - cap)
    remaining_weight = (total_weight or 0) - (F.col("weights") - weight)
    level = (
        cumulative.filter(weight > 0)
        .agg(F.max(F.try_divide(remaining_words, remaining_weight)))
        .first()[0]
    )
    target = F.least(cap, weight * (level or 0.0))
    return cumulative.select("stratum", "source_size", target.alias("target"))


def _compute_inclusion_probabilities(levels: DataFrame) -> DataFrame:
    """Compute `inclusion` per source and priority so the expected word count meets the target.

    Uses the same water-filling as `_compute_source_targets`, with probabilities capped at 1. Each
    source has few priority levels, so the window partitions are small.
    """
    levels = levels.withColumn(
        "whole_copies", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
    ).withColumn("sample_words", F.expr("target - whole_copies * source_size"))
    source_window = Window.partitionBy("stratum")
    higher_priority_words = F.sum("words").over(
        source_window.orderBy(F.desc("priority"))
    ) - F.col("words")
    cum_weighted_words = F.sum(F.expr("words * priority")).over(
        source_window.orderBy("priority")
    )
    scaled = levels.withColumn(
        "scale",
        F.try_divide(F.col("sample_words") - higher_priority_words, cum_weighted_words),
    )
    scale = F.zeroifnull(F.max("scale").over(source_window))
    return scaled.withColumn(
        "inclusion", F.least(scale * F.col("priority"), F.lit(1.0))
    )


def _log_rank(seed: int) -> Column:
    """Return log(random odds / inclusion odds). Documents with probability 1 rank first."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64("identity", F.lit(seed)), 12) + 0.5
    ) / 2**52
    inclusion = F.col("inclusion")
    rank = F.log(uniform) - F.log1p(-uniform) - F.log(inclusion) + F.log1p(-inclusion)
    return F.when(inclusion >= 1, -1000.0).when(inclusion <= 0, 1000.0).otherwise(rank)


def _with_is_sampled(rows: DataFrame) -> DataFrame:
    """Add `is_sampled`: whether the row's midpoint, in rank order, is within `sample_words`."""
    rows = rows.withColumn("bin", F.floor(F.col("rank") * RANK_BINS))
    bins = rows.groupBy("stratum", "bin").agg(F.sum("size").alias("bin_words"))
    bin_end = F.sum("bin_words").over(Window.partitionBy("stratum").orderBy("bin"))
    bins = LookupTable(bins.withColumn("bin_end", bin_end), ["stratum", "bin"])
    binned = bins.join(rows, spread_by=["identity"])

    is_cutoff_bin = F.expr(
        "bin_end - bin_words < sample_words AND sample_words < bin_end"
    )
    cutoff_rows = binned.filter(is_cutoff_bin)
    sampling_units = cutoff_rows.groupBy("stratum", "rank", "identity").agg(
        F.sum("size").alias("own")
    )
    sampling_units = running_sums(
        sampling_units, ["stratum"], ["rank", "identity"], so_far=F.col("own")
    )
    ranked_rows = cutoff_rows.join(sampling_units, ["stratum", "rank", "identity"])
    is_within_budget = F.expr("bin_end - bin_words + so_far - own / 2 <= sample_words")
    other_rows = binned.filter(~is_cutoff_bin).withColumn(
        "is_sampled", F.expr("bin_end <= sample_words")
    )
    return union_all(
        [other_rows, ranked_rows.withColumn("is_sampled", is_within_budget)]
    )
