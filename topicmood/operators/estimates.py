"""Approximate statistics with error bounds: mergeable sketches and bootstrap intervals."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmood.operators.lookup import LookupTable
from topicmood.operators.ordering import number_rows

# HyperLogLog with 2^14 registers has a standard error of 0.8%, and counts small sets exactly.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def distinct_terms(tokens: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the exact `n_tokens` and distinct `approx_terms` per group, ignoring null terms."""
    # Hash the terms first, because the sketch would ignore the empty token.
    hashed = tokens.selectExpr(*by, "if(term IS NULL, NULL, xxhash64(term)) AS term")
    sketch = F.hll_sketch_agg("term", DISTINCT_SKETCH_BITS)
    return hashed.groupBy(*by).agg(
        F.count("term").alias("n_tokens"),
        F.hll_sketch_estimate(sketch).alias("approx_terms"),
    )


def frequent_terms(tokens: DataFrame, by: Sequence[str], min_share: float) -> DataFrame:
    """Return every `term` that makes up at least `min_share` of its group's `n_tokens`.

    Terms with half that share or less are never returned. A frequent-items sketch with k counters
    has an error of at most 3.5 / k of the token count. It is sized so that the error in
    `approx_total` is within a quarter of `min_share`.
    """
    n_counters = ceil(16 / min_share)
    top_k = ceil(2 / min_share)
    sketched = tokens.groupBy(*by).agg(
        F.count("*").alias("n_tokens"),
        F.expr(f"approx_top_k(term, {top_k}, {n_counters}) AS top"),
    )
    top_terms = sketched.selectExpr(
        *by, "inline(top) AS (term, approx_total)", "n_tokens"
    )
    return top_terms.filter(
        F.col("approx_total") >= 0.75 * min_share * F.col("n_tokens")
    )


def approx_quantiles(
    df: DataFrame, by: Sequence[str], value_column: str, percents: Sequence[int]
) -> DataFrame:
    """Estimate the quantile of `value_column` per group and `percent`, with the exact `n_rows`."""
    estimates = F.percentile_approx(
        value_column, [p / 100 for p in percents], QUANTILE_ACCURACY
    )
    sketched = df.groupBy(*by).agg(
        F.count("*").alias("n_rows"), estimates.alias("estimates")
    )
    by_percent = F.map_from_arrays(F.lit(list(percents)), "estimates")
    return sketched.select(
        *by, "n_rows", F.explode(by_percent).alias("percent", value_column)
    )


def bootstrap_mean_intervals(
    df: DataFrame,
    id_column: str,
    value_columns: Sequence[str],
    level: float = 0.95,
    resamples: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap `ci_low` and `ci_high` for the mean of each of `value_columns`, keyed by `name`.

    Each input row generates one draw per resample. Draws are hash-based, so they are deterministic
    across runs and task retries.
    """
    numbered = LookupTable(
        number_rows(df, [], [id_column], "no").select("no", *value_columns), ["no"]
    )
    n_rows = max(numbered.table.count(), 1)
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, n_rows * resamples // 2**24
    )
    draws = (
        numbered.table.select("no")
        .repartition(num_partitions, "no")
        .withColumn("resample", F.expr(f"explode(sequence(1, {resamples}))"))
        .selectExpr(
            "resample", f"pmod(xxhash64({seed}, resample, no), {n_rows}) + 1 AS no"
        )
    )
    means = (
        numbered.join(draws)
        .groupBy("resample")
        .agg(*[F.avg(c).alias(c) for c in value_columns])
    )
    bounds = F.percentile("mean", [(1 - level) / 2, (1 + level) / 2])
    by_name = means.unpivot("resample", list(value_columns), "name", "mean").groupBy(
        "name"
    )
    return by_name.agg(bounds[0].alias("ci_low"), bounds[1].alias("ci_high"))
