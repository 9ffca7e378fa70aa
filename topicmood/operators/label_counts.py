"""Term counts by label and fold, aggregated into one `counts` array per term."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmood.operators.features import (
    FeatureConfig,
    count_terms_by_part,
    count_terms,
    prune_rare_occurrences,
    term_occurrences,
)
from topicmood.operators.parts import PartitionedGroups
from topicmood.scales import SentimentScale


def count_by_label(
    documents: DataFrame | PartitionedGroups,
    scale: SentimentScale,
    features: FeatureConfig,
    by: Sequence[str] = ("topic",),
    folds: int | None = None,
) -> DataFrame:
    """Run `count_terms` with `label_counts` to get the sufficient statistics for Naive Bayes.

    If a sketch is enabled, most terms that are too rare for the vocabulary are pruned.
    """
    if isinstance(documents, PartitionedGroups):
        indexed_parts = replace(documents, rows=with_cell(documents.rows, scale, folds))
        return count_terms_by_part(indexed_parts, features, scale.size)
    occurrences = term_occurrences(with_cell(documents, scale, folds), features)
    return count_terms(
        prune_rare_occurrences(occurrences, by, features),
        by,
        label_counts(scale, folds),
    )


def with_cell(
    documents: DataFrame, scale: SentimentScale, folds: int | None
) -> DataFrame:
    """Add `cell`, the flattened index of the row's (fold, label) pair.

    `label_counts` evaluates it many times per token. It is made non-nullable because the
    generated code runs about twice as fast without null checks.
    """
    cell_sql = f"(fold - 1) * {scale.size} + label" if folds else "label"
    return documents.withColumn("cell", F.expr(f"coalesce({cell_sql}, -1)"))


def label_counts(
    scale: SentimentScale, folds: int | None = None, weight: str | None = None
) -> Column:
    """Build the `counts` aggregate: the occurrence count, or the sum of `weight`, per `cell`."""
    agg_template = (
        f"sum(if(cell = {{}}, {weight}, 0))" if weight else "count_if(cell = {})"
    )
    cells = range(scale.size * (folds or 1))
    return sql_array([agg_template.format(cell) for cell in cells]).alias("counts")


def counts_excluding_fold(fold_column: str, n_labels: int, folds: int) -> Column:
    """Reduce `counts` by fold and label to per-label totals that exclude the held-out fold."""
    cells = [f"counts[{cell}]" for cell in range(folds * n_labels)]
    totals = [" + ".join(cells[label::n_labels]) for label in range(n_labels)]
    offset = f"({fold_column} - 1) * {n_labels}"
    return sql_array(
        [f"{total} - counts[{offset} + {label}]" for label, total in enumerate(totals)]
    )


def sql_array(elements: Sequence[str]) -> Column:
    """Build an array from SQL expressions. Parsing one string is much faster than composing columns."""
    return F.expr(f"array({', '.join(elements)})")
