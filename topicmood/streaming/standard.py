"""Factories that create streaming jobs with default settings for the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

from topicmood.operators.naive_bayes import NaiveBayes
from topicmood.operators.similarity import PoolSearch
from topicmood.operators.training import TrainingSet
from topicmood.plans.inputs import read_features
from topicmood.plans.scoring import store_binary_models
from topicmood.scales import BINARY, ORDINAL
from topicmood.sources.model_store import ModelStore
from topicmood.sources.tables import read_train
from topicmood.streaming.feed import (
    DailySentimentJob,
    LatestMessagesJob,
    PreparedFeedJob,
)
from topicmood.streaming.labelled import (
    ErrorMonitorJob,
    ModelUpdateJob,
    PoolSelectionJob,
    QuotaUpdateJob,
)


def prepared_feed(
    spark: SparkSession, data_dir: str, output_dir: str
) -> PreparedFeedJob:
    """Create a job that deduplicates, cleans and enriches deliveries."""
    return PreparedFeedJob(spark, output_dir)


def latest_messages(
    spark: SparkSession, data_dir: str, output_dir: str
) -> LatestMessagesJob:
    """Create a job that maintains the latest annotations for each message."""
    return LatestMessagesJob(spark, output_dir)


def daily_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DailySentimentJob:
    """Create a job that tracks daily positive shares. Trains final binary models on first run."""
    model_store = ModelStore(spark, f"{output_dir}/models")
    if not model_store.table.exists():
        store_binary_models(spark, data_dir, model_store.table.path)
    return DailySentimentJob(spark, output_dir, model_store)


def live_quotas(spark: SparkSession, data_dir: str, output_dir: str) -> QuotaUpdateJob:
    """Create a job that maintains class counts and quotas for the ordinal topics."""
    return QuotaUpdateJob(spark, output_dir, ORDINAL)


def live_picks(spark: SparkSession, data_dir: str, output_dir: str) -> PoolSelectionJob:
    """Create a job that updates the ordinal topics' selected pool rows as the pool grows."""
    search = PoolSearch(
        read_train(spark, data_dir, ORDINAL), ORDINAL, ORDINAL.pool_share
    )
    return PoolSelectionJob(spark, output_dir, search)


def live_models(spark: SparkSession, data_dir: str, output_dir: str) -> ModelUpdateJob:
    """Create a job that incrementally trains binary models on the text of all training rows."""
    return ModelUpdateJob(
        spark, output_dir, BINARY, read_features(spark, data_dir, "text")
    )


def error_monitor(
    spark: SparkSession, data_dir: str, output_dir: str
) -> ErrorMonitorJob:
    """Create a job that monitors ordinal models, trained on each topic's own text on first run."""
    model_store = ModelStore(spark, f"{output_dir}/models")
    if not model_store.table.exists():
        features = read_features(spark, data_dir, "text")
        training_set = TrainingSet.of_own_rows(
            read_train(spark, data_dir, ORDINAL), ORDINAL, features
        )
        model_store.save_naive_bayes(NaiveBayes().fit(training_set))
    return ErrorMonitorJob(spark, output_dir, model_store.load_naive_bayes())


# Maps each job factory to the input table it streams from.
SOURCE_TABLES_BY_JOB = {
    prepared_feed: "message_feed",
    latest_messages: "message_feed",
    daily_sentiment: "message_feed",
    live_quotas: "ordinal_train",
    live_picks: "ordinal_pool",
    live_models: "binary_train",
    error_monitor: "ordinal_pool",
}
