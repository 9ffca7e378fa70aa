"""Per-class quotas for the number of pool rows that each topic may borrow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmood.operators.messages import filter_valid_rows
from topicmood.scales import MIN_TOPIC_ROWS, SentimentScale


def class_counts(train: DataFrame, scale: SentimentScale) -> DataFrame:
    """Count each topic's valid rows by label, as the array `counts`. Supports streaming input."""
    count_exprs = ", ".join(f"count_if(label = {label})" for label in scale.labels)
    return (
        filter_valid_rows(train, scale)
        .groupBy("topic")
        .agg(F.expr(f"array({count_exprs})").alias("counts"))
    )


def compute_quotas(
    counts: DataFrame, scale: SentimentScale, pool_share: float
) -> DataFrame:
    """Return one row per topic and observed label, with the topic `budget` and the label `quota`.

    The budget is the number of borrowed rows that makes up `pool_share` of the corpus, and is split
    by the topic's class proportions. Both steps truncate doubles, so a class with 45 of 66 rows
    gets 29 of a budget of 44, not 30; reordering the arithmetic changes which rows are borrowed.
    """
    if not 0 <= pool_share < 1:
        raise ValueError(f"pool_share must be at least 0 and below 1, not {pool_share}")
    n_own = F.expr(" + ".join(f"counts[{index}]" for index in range(scale.size)))
    class_share = F.col("n_class") / n_own
    budget = F.floor(n_own * float(pool_share) / (1.0 - pool_share))
    classes = counts.select(
        "topic", "counts", F.posexplode("counts").alias("place", "n_class")
    )
    return classes.filter("n_class > 0").select(
        "topic",
        (F.col("place") - scale.shift).alias("label"),
        n_own.alias("n_own"),
        "n_class",
        class_share.alias("class_share"),
        budget.alias("budget"),
        F.floor(class_share * budget).alias("quota"),
    )


def topic_quotas(
    train: DataFrame,
    scale: SentimentScale,
    pool_share: float,
    min_rows: int = MIN_TOPIC_ROWS,
) -> DataFrame:
    """Return the quotas of topics that are large enough to model (at least `min_rows` valid rows)."""
    quotas = compute_quotas(class_counts(train, scale), scale, pool_share)
    return quotas.filter(F.col("n_own") >= min_rows)
