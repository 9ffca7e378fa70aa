"""Training sets, and the interfaces and prediction helpers shared by all classifiers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from dataclasses import replace
from functools import cached_property, partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmood.kernels.terms import vectorize_whole
from topicmood.operators.features import (
    VECTOR_SCHEMA,
    FeatureConfig,
    fit_vocabulary,
    index_terms,
    row_columns,
    select_terms,
    vectorize,
)
from topicmood.operators.grouped import Kernel, apply_grouped, extend_schema
from topicmood.operators.label_counts import count_by_label
from topicmood.operators.lookup import deduplicate_hot_keys
from topicmood.operators.messages import (
    RAW_COLUMNS,
    in_frequent_topics,
    labelled_rows,
    to_documents,
)
from topicmood.operators.parts import PART_COLUMNS, PartitionedGroups
from topicmood.runtime import checkpoint, repartition_small_scan, union_all
from topicmood.scales import NUM_FOLDS, SentimentScale


class TrainingSet:
    """Labelled documents, with a separate vocabulary and models for each `by` group.

    Documents have a 0-based `label` and, unless `folds` is None, a 1-based `fold`. The documents,
    vocabulary and vectors are each computed at most once, however many models use them.
    """

    def __init__(
        self,
        documents: DataFrame,
        scale: SentimentScale,
        features: FeatureConfig,
        by: Sequence[str] = ("topic",),
        folds: int | None = NUM_FOLDS,
    ) -> None:
        self.scale = scale
        self.features = features
        self.by = tuple(by)
        self.folds = folds
        self.parts = PartitionedGroups.of(documents, by, folds)

    @classmethod
    def of_corpus(
        cls,
        corpus: DataFrame,
        scale: SentimentScale,
        features: FeatureConfig,
        folds: int | None = NUM_FOLDS,
    ) -> TrainingSet:
        """Build a training set from the output of `build_corpus`."""
        return cls(corpus_documents(corpus, features), scale, features, folds=folds)

    @classmethod
    def of_own_rows(
        cls, train: DataFrame, scale: SentimentScale, features: FeatureConfig
    ) -> TrainingSet:
        """Build a training set from all sufficiently large topics, without pool rows or folds."""
        own_rows = in_frequent_topics(
            repartition_small_scan(labelled_rows(train, scale))
        )
        documents = to_documents(
            own_rows.withColumnRenamed("n_own", "n_rows"), features.blocks
        )
        return cls(documents, scale, features, folds=None)

    @property
    def documents(self) -> DataFrame:
        return self.parts.rows

    @property
    def model_folds(self) -> list[int]:
        """The held-out fold of each of a group's models. Fold 0 has no rows."""
        return list(range(1, self.folds + 1)) if self.folds else [0]

    @cached_property
    def labelled_terms(self) -> DataFrame:
        """The output of `select_terms`, with `counts` by fold and label."""
        counts = count_by_label(
            self._counted, self.scale, self.features, self.by, self.folds
        )
        return select_terms(counts, self.by, self.features)

    @cached_property
    def vocabulary(self) -> DataFrame:
        """The vocabulary. Reuses `labelled_terms` only if cached, as they cost more to compute."""
        if "labelled_terms" in vars(self):
            return index_terms(self.labelled_terms, self.by, self.features)
        return fit_vocabulary(self._counted, self.features, self.by)

    @cached_property
    def vectors(self) -> DataFrame:
        """One sparse TF-IDF vector per document and feature set."""
        if "vocabulary" in vars(self):
            return checkpoint(vectorize(self.parts, self.vocabulary, self.features))
        passthrough_columns = [*row_columns(self.documents), *PART_COLUMNS]
        vectors = [
            self.on_whole_groups(vectorize_whole, VECTOR_SCHEMA, passthrough_columns)
        ]
        if "part" in self.parts.key:
            vectors.append(
                vectorize(self.split.parts, self.split.vocabulary, self.features)
            )
        return checkpoint(union_all(vectors))

    @cached_property
    def split(self) -> TrainingSet:
        """The groups that span several parts and therefore need their terms in a table."""
        subset = copy(self)
        subset.parts = self.parts.split()
        for name in ("labelled_terms", "vocabulary", "vectors"):
            vars(subset).pop(name, None)
        return subset

    def on_whole_groups(
        self, kernel: Kernel, extra_schema: str, passthrough_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Apply `kernel` to each unsplit group, passing the feature `sets` and `rules`.

        The kernel fits the group's vocabulary itself, so terms are never exploded into rows. It
        returns `passthrough_columns` (by default the documents' own) plus those in `extra_schema`.
        Multiple calls in one query plan share a shuffle.
        """
        unsplit = self.parts.whole()
        kernel = partial(
            kernel, sets=self.features.set_blocks, rules=self.features.rules
        )
        schema = extend_schema(
            unsplit.rows, passthrough_columns or row_columns(unsplit.rows), extra_schema
        )
        return apply_grouped(unsplit.rows, self.by, kernel, schema, unsplit.tasks)

    @contextmanager
    def shuffled_once(self, *carried: str) -> Iterator[list[TrainingSet]]:
        """Yield a training set per subset of `PartitionedGroups.shuffled_once`, for multi-pass jobs.

        Each group is in exactly one subset. Documents keep their group key, their blocks and the
        `carried` columns. Materialize the results before leaving the `with` block.
        """
        rows = self.documents.select(
            *self.by, *carried, *self.features.blocks, *PART_COLUMNS
        )
        with replace(self.parts, rows=rows).shuffled_once() as subsets:
            yield [self._of_parts(parts, self.features) for parts in subsets]

    def final_set(self, documents: DataFrame, features: FeatureConfig) -> TrainingSet:
        """Build a training set without folds from `documents` selected from this training set.

        Unsplit groups keep their partitioning. Split groups were split by fold, so are split again.
        """
        if "part" in self.parts.key:
            return TrainingSet(
                documents.drop(*PART_COLUMNS), self.scale, features, self.by, None
            )
        return self._of_parts(replace(self.parts, rows=documents, folds=None), features)

    def _of_parts(
        self, parts: PartitionedGroups, features: FeatureConfig
    ) -> TrainingSet:
        clone = copy(self)
        clone.parts, clone.folds, clone.features = parts, parts.folds, features
        for name in ("labelled_terms", "vocabulary", "vectors", "split"):
            vars(clone).pop(name, None)
        return clone

    @property
    def _counted(self) -> DataFrame | PartitionedGroups:
        """The input for term counting: the parts, or the documents if a sketch filters singletons."""
        return self.documents if self.features.sketch else self.parts


class Classifier(Protocol):
    """A classifier that predicts each fold of a training set after training on the other folds."""

    name: str

    def held_out(self, data: TrainingSet) -> DataFrame:
        """Return one row per document and `feature_set`, with its columns and `prediction`."""


class Model(Protocol):
    """A collection of fitted per-group models."""

    features: FeatureConfig
    by: tuple[str, ...]

    def predict(self, documents: PartitionedGroups) -> DataFrame:
        """Return one row per document and `feature_set`; `prediction` is null without a model."""


def corpus_documents(
    corpus: DataFrame, features: FeatureConfig, *extra_columns: str
) -> DataFrame:
    """Project the corpus to its key, fold, label, `extra_columns` and the blocks `features` needs."""
    columns = [
        "topic",
        "origin",
        "row_id",
        "fold",
        "label",
        "n_rows",
        *extra_columns,
        *RAW_COLUMNS,
    ]
    return to_documents(corpus.select(columns), features.blocks)


def predict_held_out_by_model(
    data: TrainingSet, classifiers: Sequence[Classifier]
) -> DataFrame:
    """Union the classifiers' held-out predictions on the same folds, tagged with a `model` column."""
    columns = [*row_columns(data.documents), "feature_set", "prediction"]
    return union_all(
        classifier.held_out(data).select(
            *columns, F.lit(classifier.name).alias("model")
        )
        for classifier in classifiers
    )


def classify(model: Model, messages: DataFrame) -> DataFrame:
    """Clean distinct raw messages and predict each with its group's model, without refitting."""
    return model.predict(_to_document_parts(model, messages))


def classify_once(model: Model, messages: DataFrame, id_column: str) -> DataFrame:
    """Like `classify`, but deduplicate first. The text is shuffled only once.

    Rows with the same id are assumed to be identical.
    """
    return model.predict(to_deduplicated_parts(model, messages, id_column))


def to_deduplicated_parts(
    model: Model, messages: DataFrame, id_column: str
) -> PartitionedGroups:
    """Convert raw messages to the model's documents, keeping one row for all duplicates of an id."""
    return _to_document_parts(
        model, deduplicate_hot_keys(messages, [id_column])
    ).distinct()


def _to_document_parts(model: Model, messages: DataFrame) -> PartitionedGroups:
    return PartitionedGroups.of(
        to_documents(messages, model.features.blocks), model.by
    ).with_present_groups()
