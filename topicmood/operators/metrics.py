"""Evaluation metrics for predictions, and their averages across folds and topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmood.operators.ordering import running_sums
from topicmood.scales import SentimentScale


def _safe_ratio_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


# Label 1 is the positive class. A ratio with a zero denominator is 0 and is included in the mean.
_BINARY_METRIC_SQL = {
    "accuracy": "try_divide(tp + tn, tp + tn + fp + fn)",
    "f1_positive": _safe_ratio_sql("2 * tp", "2 * tp + fp + fn"),
    "mean_precision": f"({_safe_ratio_sql('tp', 'tp + fp')} + {_safe_ratio_sql('tn', 'tn + fn')}) / 2",
    "macro_recall": f"({_safe_ratio_sql('tp', 'tp + fn')} + {_safe_ratio_sql('tn', 'tn + fp')}) / 2",
}
_CONFUSION_CELLS = {"tp": (1, 1), "tn": (0, 0), "fp": (0, 1), "fn": (1, 0)}

BINARY_METRICS = tuple(_BINARY_METRIC_SQL)
ORDINAL_METRICS = ("micro_mae", "class_scaled_mae", "macro_mae")
# Metrics within this tolerance are equal; the difference is due to floating-point summation order.
METRIC_TOLERANCE = 1e-9


def binary_scores(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `n_rows`, the confusion counts `tp`, `tn`, `fp`, `fn`, and `BINARY_METRICS` per group."""
    confusion_aggs = [
        F.expr(f"count_if(label = {label} AND prediction = {prediction}) AS {cell}")
        for cell, (label, prediction) in _CONFUSION_CELLS.items()
    ]
    counts = predictions.groupBy(*by).agg(F.count("*").alias("n_rows"), *confusion_aggs)
    return counts.withColumns(
        {name: F.expr(formula) for name, formula in _BINARY_METRIC_SQL.items()}
    )


def ordinal_scores(
    predictions: DataFrame, by: Sequence[str], scale: SentimentScale
) -> DataFrame:
    """Compute `n_rows`, `n_right`, `total_error` and `ORDINAL_METRICS` per group.

    `micro_mae` is the mean absolute error over rows; `macro_mae` averages the per-label MAE over
    the labels present. `class_scaled_mae` divides the *total* error by each present label's row
    count and averages over the whole scale, so it can exceed the largest possible error. If
    `predictions` has an `n_rows` column, it is used as a frequency weight.
    """
    labels = range(scale.size)
    weight = "n_rows" if "n_rows" in predictions.columns else "1L"
    error = f"abs(prediction - label) * {weight}"
    class_sizes = [f"sum(if(label = {c}, {weight}, 0))" for c in labels]
    class_errors = [f"sum(if(label = {c}, {error}, 0))" for c in labels]
    inverse_size_sum = " + ".join(_safe_ratio_sql("1D", size) for size in class_sizes)
    mae_sum = " + ".join(
        _safe_ratio_sql(total, size) for total, size in zip(class_errors, class_sizes)
    )
    n_present = " + ".join(f"sign({size})" for size in class_sizes)
    return predictions.groupBy(*by).agg(
        F.expr(f"sum({weight}) AS n_rows"),
        F.expr(f"sum(if(prediction = label, {weight}, 0)) AS n_right"),
        F.expr(f"sum({error}) AS total_error"),
        F.expr(f"sum({error}) / sum({weight}) AS micro_mae"),
        F.expr(
            f"sum({error}) * ({inverse_size_sum}) / {scale.size} AS class_scaled_mae"
        ),
        F.expr(f"({mae_sum}) / ({n_present}) AS macro_mae"),
    )


def metric_names(scale: SentimentScale) -> tuple[str, ...]:
    return BINARY_METRICS if scale.size == 2 else ORDINAL_METRICS


def compute_scores(
    predictions: DataFrame, by: Sequence[str], scale: SentimentScale
) -> DataFrame:
    """Compute binary or ordinal metrics per group, depending on the scale."""
    if scale.size == 2:
        return binary_scores(predictions, by)
    return ordinal_scores(predictions, by, scale)


def mean_scores(
    scores: DataFrame, by: Sequence[str], scale: SentimentScale, count_alias: str
) -> DataFrame:
    """Compute each metric's unweighted mean, the sum of `n_rows`, and the row count as `count_alias`."""
    mean_aggs = [F.avg(name).alias(name) for name in metric_names(scale)]
    count_aggs = [F.count("*").alias(count_alias), F.sum("n_rows").alias("n_rows")]
    return scores.groupBy(*by).agg(*count_aggs, *mean_aggs)


def topic_scores(
    predictions: DataFrame, by: Sequence[str], scale: SentimentScale
) -> DataFrame:
    """Average each metric across folds per `by` and topic, without weighting by fold size."""
    per_fold = compute_scores(predictions, [*by, "topic", "fold"], scale)
    return mean_scores(per_fold, [*by, "topic"], scale, "n_folds").drop("n_folds")


def overall_scores(
    per_topic: DataFrame, by: Sequence[str], scale: SentimentScale
) -> DataFrame:
    """Macro-average each metric across topics per `by`. Rows are never pooled."""
    return mean_scores(per_topic, by, scale, "n_topics")


def mark_most_accurate(scores: DataFrame, param_columns: Sequence[str]) -> DataFrame:
    """Flag the most accurate row as `best`, breaking ties by the lowest parameter values.

    Expects a small table with one row per parameter combination.
    """
    window = Window.partitionBy()
    is_below_max = F.col("accuracy") < F.max("accuracy").over(window) - METRIC_TOLERANCE
    is_best = F.row_number().over(window.orderBy("falls_short", *param_columns)) == 1
    flagged = scores.withColumn("falls_short", is_below_max)
    return flagged.withColumn("best", is_best).drop("falls_short")


def running_scores(
    per_topic: DataFrame, by: Sequence[str], scale: SentimentScale, step: int
) -> DataFrame:
    """Compute cumulative means in topic name order, every `step` topics and at the last topic.

    `topics_done` is the number of topics included in each mean.
    """
    names = metric_names(scale)
    values = {f"sum_{name}": F.col(name) for name in names}
    sums = running_sums(per_topic, by, ["topic"], topics_done=F.lit(1), **values)
    means = [f"sum_{name} / topics_done AS {name}" for name in names]
    last_row_sql = (
        f"max(struct(topics_done, topic AS last_topic, {', '.join(means)})) AS line"
    )
    grouped_by_step = sums.groupBy(*by, F.expr(f"(topics_done - 1) div {step}"))
    return grouped_by_step.agg(F.expr(last_row_sql)).select(*by, "line.*")
