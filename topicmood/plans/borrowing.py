"""Supplement each topic's training data with similar pool rows and report on the selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmood.operators.corpus import split_counts
from topicmood.operators.lookup import LookupTable
from topicmood.operators.messages import (
    BLOCKS,
    enrich,
    in_frequent_topics,
    filter_valid_rows,
)
from topicmood.operators.profiles import category_words
from topicmood.operators.quotas import topic_quotas
from topicmood.operators.similarity import CandidatePool, PoolSearch
from topicmood.plans.inputs import read_corpus
from topicmood.runtime import checkpoint, run_concurrently
from topicmood.scales import BINARY, ORDINAL, SentimentScale
from topicmood.sources.tables import read_pool, read_train


def class_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each two-point topic's class distribution, and how many rows of each class it may borrow."""
    return topic_quotas(read_train(spark, data_dir, BINARY), BINARY, BINARY.pool_share)


def topic_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each two-point topic's profile: its category words, and the rows that hold each."""
    return category_words(
        in_frequent_topics(
            filter_valid_rows(read_train(spark, data_dir, BINARY), BINARY)
        )
    )


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each binary topic's candidate pool rows by category overlap."""
    search, pool = _search(spark, data_dir, BINARY, BINARY.pool_share)
    return search.overlap_counts(pool)


def select_similar(
    spark: SparkSession, data_dir: str, pool_share: float = 0.2
) -> DataFrame:
    """Select the most similar binary pool rows for each topic, matching its class proportions."""
    search, pool = _search(spark, data_dir, BINARY, pool_share)
    return search.select(pool)


def approx_select_similar(
    spark: SparkSession, data_dir: str, quality: float = 0.9
) -> DataFrame:
    """Select similar binary pool rows with an approximate search that prunes more of a large pool.

    The selection reaches at least the fraction `quality` of the best overlap.
    """
    search, pool = _search(spark, data_dir, BINARY, BINARY.pool_share)
    return search.select(pool, quality).drop("pick_no")


def binary_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's own and borrowed binary rows, cleaned, numbered and split into folds."""
    return _cleaned_corpus(spark, data_dir, BINARY)


def ordinal_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's own and borrowed ordinal rows, labelled 0 to 4 and split into folds."""
    return _cleaned_corpus(spark, data_dir, ORDINAL)


def fold_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per class in every ordinal training and test split, to detect missing classes."""
    return split_counts(read_corpus(spark, data_dir, ORDINAL))


def borrow_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quota shortfalls and zero-overlap selections per ordinal topic and label."""
    search, pool = _search(spark, data_dir, ORDINAL, ORDINAL.pool_share)
    selected = search.select(pool)
    selection_stats = selected.groupBy("topic", "label").agg(
        F.count("*").alias("n_picks"),
        F.count_if(F.col("overlap") == 0).alias("n_zero"),
        F.min("overlap").alias("min_overlap"),
        F.avg("overlap").alias("mean_overlap"),
    )
    return search.quotas.join(selection_stats, ["topic", "label"], "left").selectExpr(
        "topic",
        "label",
        "quota",
        "coalesce(n_picks, 0) AS n_borrowed",
        "quota - coalesce(n_picks, 0) AS shortfall",
        "coalesce(n_zero, 0) AS n_zero_overlap",
        "min_overlap",
        "mean_overlap",
    )


def borrow_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each binary topic's borrowed rows by source topic, and how many others also borrow."""
    pool = read_pool(spark, data_dir, BINARY)
    search, candidates = _search(spark, data_dir, BINARY, BINARY.pool_share)
    selected = checkpoint(search.select(candidates).select("topic", "row_id"))
    borrower_counts = selected.groupBy("row_id").agg(F.count("*").alias("n_borrowers"))
    sources = borrower_counts.join(
        pool.selectExpr("row_id", "topic AS source_topic"), "row_id"
    )
    with_sources = LookupTable(sources, ["row_id"]).join(selected, spread_by=["topic"])
    source_counts = with_sources.groupBy("topic", "source_topic").agg(
        F.count("*").alias("n_borrowed"),
        F.count_if(F.col("n_borrowers") > 1).alias("n_shared"),
    )
    totals = LookupTable(selected.groupBy("topic").count(), ["topic"])
    with_totals = totals.join(source_counts, spread_by=["source_topic"])
    return with_totals.withColumn("share", F.expr("n_borrowed / count")).drop("count")


def _search(
    spark: SparkSession, data_dir: str, scale: SentimentScale, pool_share: float
) -> tuple[PoolSearch, CandidatePool]:
    return run_concurrently(
        spark,
        lambda: PoolSearch(read_train(spark, data_dir, scale), scale, pool_share),
        lambda: CandidatePool(read_pool(spark, data_dir, scale), scale),
    )


def _cleaned_corpus(
    spark: SparkSession, data_dir: str, scale: SentimentScale
) -> DataFrame:
    return enrich(read_corpus(spark, data_dir, scale)).select(
        "topic",
        "origin",
        "row_id",
        "source_topic",
        "position",
        "fold",
        "label",
        *BLOCKS,
    )
