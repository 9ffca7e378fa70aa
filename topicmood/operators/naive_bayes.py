"""Multinomial Naive Bayes on TF-IDF weights, for all topics and folds in one aggregation.

Term counts per label fully determine a model. They are additive, so each fold's training counts
are the topic's totals minus the held-out fold, and rows never need to be replicated per fold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmood.kernels.packed import merge_packed, pack_by_group
from topicmood.kernels.terms import cross_validate_naive_bayes, naive_bayes_scores
from topicmood.operators.features import (
    IS_DOCUMENT_COUNT,
    FeatureConfig,
    count_terms,
    term_occurrences,
    row_columns,
    select_terms,
    with_idf,
)
from topicmood.operators.grouped import (
    Kernel,
    apply_grouped,
    apply_per_batch,
    apply_with_broadcast,
    extend_schema,
)
from topicmood.operators.label_counts import (
    counts_excluding_fold,
    label_counts,
    sql_array,
    with_cell,
)
from topicmood.operators.parts import PartitionedGroups
from topicmood.operators.training import TrainingSet
from topicmood.runtime import checkpoint, union_all
from topicmood.scales import SentimentScale

# Scores within this tolerance of the maximum are tied. Ties are broken by the lowest label.
SCORE_TOLERANCE = 1e-9

_SCORES_SCHEMA = "feature_set string, smoothing double, scores array<double>"


@dataclass(frozen=True)
class NaiveBayes:
    """Naive Bayes estimator. `smoothing` is added to the class sizes and the summed term weights."""

    smoothing: float = 1.0
    name = "naive_bayes"

    def __post_init__(self) -> None:
        if self.smoothing <= 0:
            raise ValueError(f"smoothing must be positive, not {self.smoothing}")

    def fit(self, data: TrainingSet) -> NaiveBayesModel:
        """Fit one model per group and fold, or per group if the training set has no folds."""
        return NaiveBayesModel(
            data.labelled_terms,
            data.scale,
            data.features,
            self.smoothing,
            data.by,
            data.folds,
        )

    def fit_counts(
        self,
        counts: DataFrame,
        scale: SentimentScale,
        features: FeatureConfig,
        by: Sequence[str] = ("topic",),
        folds: int | None = None,
    ) -> NaiveBayesModel:
        """Fit models from the output of `count_by_label`."""
        terms = select_terms(counts, by, features)
        return NaiveBayesModel(terms, scale, features, self.smoothing, tuple(by), folds)

    def fit_on_other_folds(self, data: TrainingSet, folds: int) -> NaiveBayesModel:
        """Fit on data grouped by `fold`, also excluding the held-out fold from the vocabulary and IDF."""
        by = [name for name in data.by if name != "fold"]
        n_labels = data.scale.size
        doc_freqs = sql_array(
            [f"count_if(is_last AND fold != {fold + 1})" for fold in range(folds)]
        )
        occurrences = term_occurrences(
            with_cell(data.documents, data.scale, folds), data.features
        )
        term_counts = count_terms(
            occurrences, by, label_counts(data.scale, folds), doc_freqs.alias("dfs")
        )
        per_fold = (
            term_counts.filter(f"df >= {data.features.min_df} OR {IS_DOCUMENT_COUNT}")
            .withColumn("fold", F.expr(f"explode(sequence(1, {folds}))"))
            .withColumn("df", F.expr("dfs[fold - 1]"))
            .withColumn("counts", counts_excluding_fold("fold", n_labels, folds))
            .withColumn(
                "total", F.expr(" + ".join(f"counts[{c}]" for c in range(n_labels)))
            )
        )
        return self.fit_counts(per_fold.drop("dfs"), data.scale, data.features, data.by)

    def held_out(self, data: TrainingSet) -> DataFrame:
        """Return out-of-fold predictions with the same schema as `predict`.

        Unsplit topics are fitted and scored in a single step.
        """
        params = {
            "n_labels": data.scale.size,
            "folds": data.folds,
            "smoothing": self.smoothing,
        }
        scored = data.on_whole_groups(
            partial(cross_validate_naive_bayes, **params), _SCORES_SCHEMA
        )
        unsplit_predictions = _predict_from_scores(scored, data.scale)
        if "part" not in data.parts.key:
            return unsplit_predictions
        return union_all(
            [unsplit_predictions, self.fit(data.split).predict(data.split.parts)]
        )


@dataclass(frozen=True)
class NaiveBayesModel:
    """Per-group models, stored as the output of `select_terms` with each term's `label_counts`."""

    terms: DataFrame
    scale: SentimentScale
    features: FeatureConfig
    smoothing: float = 1.0
    by: tuple[str, ...] = ("topic",)
    folds: int | None = None
    packed_terms: DataFrame | None = None

    def packed(self) -> NaiveBayesModel:
        """Return a packed copy, so that repeated `predict` calls avoid shuffling one row per term.

        Terms are packed map-side, then merged into one row per group, bounded in size by `max_terms`.
        """
        model_terms = self.terms.select(*self.by, "block", "term", "df", "counts")
        schema = extend_schema(model_terms, self.by, "packed binary")
        packed = apply_per_batch(
            model_terms, partial(pack_by_group, key=self.by), schema
        )
        merged = apply_grouped(packed, self.by, merge_packed, schema)
        return replace(self, packed_terms=checkpoint(merged))

    def predict(
        self, documents: PartitionedGroups, smoothings: Sequence[float] | None = None
    ) -> DataFrame:
        """Return one prediction per document, `feature_set` and `smoothing`.

        `scores` holds each label's log score, `score` the maximum and `prediction` its label.
        All three are null for groups without a model.
        """
        if self.packed_terms is None:
            model_terms = self.terms.select(*self.by, "block", "term", "df", "counts")
            terms = documents.copy_terms(model_terms, self.folds)
        else:
            terms = documents.copy_to_parts(self.packed_terms)
        schema = extend_schema(
            documents.rows, row_columns(documents.rows), _SCORES_SCHEMA
        )
        return _predict_from_scores(
            documents.apply(terms, self._kernel(smoothings), schema), self.scale
        )

    def predict_in_place(self, documents: DataFrame) -> DataFrame:
        """Predict with a single model, broadcasting it to avoid shuffling the documents.

        The vocabulary has at most `max_terms` terms per block, which bounds the broadcast size.
        """
        max_rows = self.features.max_terms * len(self.features.blocks) + 1
        model_terms = self.terms.select(*self.by, "block", "term", "df", "counts")
        terms = model_terms.limit(max_rows + 1).toArrow()
        if len(terms.group_by(self.by).aggregate([])) > 1:
            raise ValueError("only the model of a single group can be broadcast")
        schema = extend_schema(documents, row_columns(documents), _SCORES_SCHEMA)
        scored = apply_with_broadcast(documents, terms, self._kernel(None), schema)
        return _predict_from_scores(scored, self.scale)

    def _kernel(self, smoothings: Sequence[float] | None) -> Kernel:
        return partial(
            naive_bayes_scores,
            sets=self.features.set_blocks,
            n_labels=self.scale.size,
            smoothings=smoothings or [self.smoothing],
            use_idf=self.features.use_idf,
        )

    def with_parameters(self) -> DataFrame:
        """Return one row per term and model, with `idf` and per-label `log_prior` and `log_theta`."""
        if len(self.features.sets) != 1:
            raise ValueError("parameters can be listed for one feature set at a time")
        labels = range(self.scale.size)
        terms = with_idf(self.terms, self.by, self.features)
        model_key = list(self.by)
        if self.folds:
            terms = terms.withColumn(
                "fold", F.expr(f"explode(sequence(1, {self.folds}))")
            )
            terms = terms.withColumn(
                "counts", counts_excluding_fold("fold", len(labels), self.folds)
            )
            model_key.append("fold")

        model_window = f"OVER (PARTITION BY {', '.join(model_key)})"
        alpha = f"{float(self.smoothing)}D"
        term_weights = [
            f"if({IS_DOCUMENT_COUNT}, NULL, counts[{c}] * idf + {alpha})"
            for c in labels
        ]
        class_sizes = [
            f"max(if({IS_DOCUMENT_COUNT}, counts[{c}], NULL)) {model_window}"
            for c in labels
        ]
        smoothed_sizes = [
            f"if(n_class[{c}] > 0, n_class[{c}] + {alpha}, 0)" for c in labels
        ]
        log_thetas = [
            f"ln({weight} / sum({weight}) {model_window})" for weight in term_weights
        ]
        log_priors = [
            f"ln({size} / ({' + '.join(smoothed_sizes)}))" for size in smoothed_sizes
        ]
        fitted = terms.withColumns(
            {"n_class": sql_array(class_sizes), "log_theta": sql_array(log_thetas)}
        )
        return fitted.withColumn("log_prior", sql_array(log_priors))


def _predict_from_scores(scored: DataFrame, scale: SentimentScale) -> DataFrame:
    labels = range(scale.size)
    when_clauses = " ".join(
        f"WHEN scores[{c}] >= score - {SCORE_TOLERANCE} THEN {c}" for c in labels
    )
    with_max_score = scored.withColumn("score", F.array_max("scores"))
    return with_max_score.withColumn("prediction", F.expr(f"CASE {when_clauses} END"))


def term_parameters(terms: DataFrame) -> DataFrame:
    """Explode the output of `with_parameters` to one row per term and `label` seen in training."""
    per_label = terms.filter(f"NOT {IS_DOCUMENT_COUNT}").selectExpr(
        "* EXCEPT (counts, n_class)", "posexplode(n_class) AS (label, n_class)"
    )
    return per_label.filter("n_class > 0").withColumns(
        {name: F.expr(f"{name}[label]") for name in ("log_prior", "log_theta")}
    )


def confidence(scale: SentimentScale) -> Column:
    """Return the predicted label's probability, exponentiating score differences to avoid overflow."""
    normalizer = " + ".join(
        f"exp(scores[{c}] - scores[prediction])" for c in range(scale.size)
    )
    return F.expr(f"1D / ({normalizer})")


def class_index(scale: SentimentScale) -> Column:
    """Return the prediction's zero-based index among the labels its model was trained on."""
    lower_label_flags = [
        f"int({c} < prediction AND {has_trained_label(c)})" for c in range(scale.size)
    ]
    return F.expr(" + ".join(lower_label_flags))


def has_trained_label(label: int | str) -> str:
    """Return a SQL predicate for whether a prediction's model had training rows with this label."""
    return f"scores[{label}] > double('-infinity')"
