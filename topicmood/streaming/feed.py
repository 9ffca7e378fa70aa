"""Streaming jobs for the feed of new, unlabelled messages, deduplicated by `delivery_id`."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from topicmood.kernels.arrays import first_of_each
from topicmood.operators.grouped import apply_per_batch
from topicmood.operators.messages import BLOCKS, RAW_COLUMNS, enrich
from topicmood.operators.training import classify
from topicmood.sources.model_store import ModelStore
from topicmood.streaming.base import StreamingJob, TableUpdateJob, add_to_stored_totals

_PREPARED_SCHEMA = (
    "delivery_id bigint, message_id bigint, topic string, "
    "text string, text_cat string, text_con string"
)


class PreparedFeedJob(StreamingJob):
    """Cleans and enriches each delivery and appends it to the `prepared` Parquet table."""

    def read(self) -> DataFrame:
        return self.spark.read.schema(_PREPARED_SCHEMA).parquet(
            f"{self.output_dir}/prepared"
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        enriched_df = enrich(_deduplicate_deliveries(stream_df))
        prepared_df = enriched_df.select("delivery_id", "message_id", "topic", *BLOCKS)
        return prepared_df.writeStream.format("parquet").option(
            "path", f"{self.output_dir}/prepared"
        )


class LatestMessagesJob(TableUpdateJob):
    """Upserts the most recently received delivery for each message and topic into `messages`.

    Deliveries with a null message ID or topic are written to `quarantine`.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.table = self._table("messages", "message_id", "topic")
        self.quarantine = self._table("quarantine", "delivery_id")

    def read(self) -> DataFrame:
        columns = ["message_id", "topic", "delivery_id", "n_deliveries", *RAW_COLUMNS]
        return self.table.read().select(columns)

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        # Group deliveries with a null key by `delivery_id`, so each one survives the aggregation.
        invalid_id = F.expr(
            "if(message_id IS NULL OR topic IS NULL, delivery_id, NULL) AS stray_id"
        )
        latest = F.max(F.struct("received_at", "delivery_id", *RAW_COLUMNS)).alias(
            "latest"
        )
        by_message = _deduplicate_deliveries(stream_df).groupBy(
            "message_id", "topic", invalid_id
        )
        return by_message.agg(latest, F.count("*").alias("n_deliveries"))

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        reason_sql = "if(message_id IS NULL, 'null message_id', 'null topic') AS reason"
        invalid_df = batch_df.filter("stray_id IS NOT NULL")
        self.quarantine.upsert(
            invalid_df.selectExpr("message_id", "topic", "latest.*", reason_sql),
            batch_id,
        )
        valid_df = batch_df.filter("stray_id IS NULL")
        self.table.upsert(
            valid_df.select("message_id", "topic", "n_deliveries", "latest.*"), batch_id
        )


class DailySentimentJob(TableUpdateJob):
    """Maintains the share of positive messages per topic and UTC posting date in `daily`.

    The binary models are loaded from `models` once, when the job is created.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, models: ModelStore
    ) -> None:
        super().__init__(spark, output_dir)
        self.table = self._table("daily", "topic", "posted_on")
        self._model = models.load_naive_bayes().packed()

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        valid_df = _deduplicate_deliveries(
            stream_df.filter("posted_at IS NOT NULL AND topic IS NOT NULL")
        )
        return valid_df.selectExpr(
            "delivery_id", "topic", "date(posted_at) posted_on", *RAW_COLUMNS
        )

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = classify(self._model, batch_df).filter("prediction IS NOT NULL")
        counts_df = scored_df.groupBy(self.table.key).agg(
            F.count("*").alias("n_scored"),
            F.expr("count_if(prediction = 1) AS n_positive"),
        )
        totals_df = add_to_stored_totals(counts_df, self.table, self.table.key)
        self.table.upsert(
            totals_df.selectExpr("*", "n_positive / n_scored AS positive_share"),
            batch_id,
        )


def _deduplicate_deliveries(feed_df: DataFrame) -> DataFrame:
    # Streaming `dropDuplicates` has no map-side step, so a heavily duplicated key skews one task.
    # Deduplicate each batch of rows within its partition first, which needs no shuffle or state.
    locally_deduped_df = apply_per_batch(
        feed_df, partial(first_of_each, column="delivery_id"), feed_df.schema
    )
    return locally_deduped_df.dropDuplicates(["delivery_id"])
