"""Streaming jobs that update quotas, pool selections, models and metrics from labelled rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmood.operators.features import FeatureConfig
from topicmood.operators.label_counts import count_by_label
from topicmood.operators.messages import labelled_rows, to_documents
from topicmood.operators.metrics import ordinal_scores
from topicmood.operators.naive_bayes import NaiveBayes, NaiveBayesModel, term_parameters
from topicmood.operators.quotas import class_counts, compute_quotas
from topicmood.operators.similarity import CandidatePool, PoolSearch
from topicmood.operators.training import classify
from topicmood.runtime import checkpoint
from topicmood.scales import MIN_TOPIC_ROWS, SentimentScale
from topicmood.sources.model_store import CountStore
from topicmood.streaming.base import TableUpdateJob, add_to_stored_totals


class QuotaUpdateJob(TableUpdateJob):
    """Maintains each topic's class counts in `quotas`, plus its quotas once it has enough rows."""

    def __init__(
        self, spark: SparkSession, output_dir: str, scale: SentimentScale
    ) -> None:
        super().__init__(spark, output_dir)
        self.table = self._table("quotas", "topic")
        self._scale = scale

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        return class_counts(stream_df, self._scale)

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        quotas_df = compute_quotas(
            batch_df, self._scale, self._scale.pool_share
        ).selectExpr(
            "topic",
            "label",
            "n_class",
            "n_own AS n_usable",
            f"n_own >= {MIN_TOPIC_ROWS} AS kept",
            f"if(n_own >= {MIN_TOPIC_ROWS}, quota, NULL) AS quota",
        )
        self.table.upsert(quotas_df, batch_id)


class PoolSelectionJob(TableUpdateJob):
    """Maintains the top-ranked pool rows for each topic of a static training table in `picks`.

    Only new rows are scored. The top candidates are merged with the stored selections and replace
    lower-ranked ones. `weakest` holds the cutoff row that a candidate must outrank, so stored
    selections are read only for topics with qualifying candidates.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, search: PoolSearch
    ) -> None:
        super().__init__(spark, output_dir)
        self.table = self._table("picks", "topic", "label")
        self._weakest = self._table("weakest", "topic", "label")
        self._search = search

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        search = self._search
        pool = CandidatePool(batch_df, self._search.scale)
        if self._weakest.exists():
            selected_df = checkpoint(search.rivals(self._weakest.read(), pool))
        else:
            selected_df = checkpoint(search.select(pool))
        if self.table.exists():
            stored_df = self.table.read_matching(selected_df.select(self.table.key))
            selected_df = checkpoint(search.best_of(stored_df, selected_df))
        self.table.upsert(selected_df, batch_id)
        # A failure before this write leaves some cutoffs too low, which only admits extra
        # candidates and does not affect the result.
        self._weakest.upsert(search.weakest(selected_df), batch_id)


class ModelUpdateJob(TableUpdateJob):
    """Incrementally updates the Naive Bayes models in `models` to match a refit on all rows so far.

    Spark's state store holds the label counts of all terms, including those still below `min_df`.
    A batch reads and writes only the counts of its own terms, however many topics it affects. State
    is keyed by topic and term, so a hot topic is distributed across all tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        scale: SentimentScale,
        features: FeatureConfig,
    ) -> None:
        super().__init__(spark, output_dir)
        self.models = CountStore(spark, f"{output_dir}/models")
        self.table = self.models.table
        self._scale = scale
        # A rare term may become frequent later, so no terms can be pruned up front.
        self._features = replace(features, sketch=False)

    def read(self) -> DataFrame:
        parameters_df = term_parameters(self.models.load_naive_bayes().terms)
        columns = [
            "topic",
            "label",
            "block",
            "term",
            "df",
            "idf",
            "log_prior",
            "log_theta",
        ]
        return parameters_df.select(columns)

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        documents_df = to_documents(
            labelled_rows(stream_df, self._scale), self._features.blocks
        )
        return count_by_label(documents_df, self._scale, self._features)

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        settings = self._scale, self._features, NaiveBayes(), MIN_TOPIC_ROWS
        self.models.update(batch_df, *settings, batch_id)


class ErrorMonitorJob(TableUpdateJob):
    """Maintains the error metrics of static models over all labelled rows so far in `errors`.

    Metrics are derived from the `confusion` table, which holds each topic's confusion matrix.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, model: NaiveBayesModel
    ) -> None:
        super().__init__(spark, output_dir)
        if len(model.features.sets) != 1:
            raise ValueError("errors are monitored for one feature set at a time")
        self.table = self._table("errors", "topic")
        self._model = model
        self._confusion = self._table("confusion", "topic")

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        return labelled_rows(stream_df, self._model.scale)

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._confusion.has_batch(batch_id):
            group_cols = ["topic", "label", "prediction"]
            scored_df = classify(self._model, batch_df).filter("prediction IS NOT NULL")
            counts_df = scored_df.groupBy(group_cols).agg(F.count("*").alias("n_rows"))
            self._confusion.upsert(
                add_to_stored_totals(counts_df, self._confusion, group_cols), batch_id
            )

        confusion_df = self._confusion.read_matching(batch_df.select("topic"))
        metrics_df = ordinal_scores(confusion_df, ["topic"], self._model.scale)
        self.table.upsert(metrics_df.drop("total_error"), batch_id)
