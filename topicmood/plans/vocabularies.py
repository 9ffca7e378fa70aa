"""Jobs that build tokens, vocabularies and feature vectors, plus reports for sizing them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmood.functions.text import remove_stop_words
from topicmood.operators.estimates import distinct_terms, frequent_terms
from topicmood.operators.features import (
    tokenize_blocks,
    term_weights,
    tokens,
    vectorize,
)
from topicmood.operators.messages import (
    BLOCKS,
    RAW_COLUMNS,
    in_frequent_topics,
    filter_on_scale,
    to_documents,
    filter_valid_rows,
)
from topicmood.operators.training import TrainingSet
from topicmood.plans.inputs import read_corpus, read_features, read_training_set
from topicmood.runtime import checkpoint, repartition_small_scan, union_all
from topicmood.scales import BINARY, ORDINAL
from topicmood.sources.stop_words import read_stop_words
from topicmood.sources.tables import read_train

_TOPIC_BLOCK_KEYS = ["topic", "block"]


def message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the three blocks of each binary training row and remove stop words."""
    messages_df = repartition_small_scan(
        read_train(spark, data_dir, BINARY).select("row_id", *RAW_COLUMNS)
    )
    filtered_tokens = remove_stop_words(
        F.col("pieces"), read_stop_words(spark, data_dir)
    )
    return tokenize_blocks(to_documents(messages_df), BLOCKS).select(
        "row_id",
        "block",
        F.size("pieces").alias("n_pieces"),
        filtered_tokens.alias("tokens"),
    )


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary of each binary corpus and block, with term counts and IDF."""
    features = replace(read_features(spark, data_dir), sketch=True)
    return TrainingSet.of_corpus(
        read_corpus(spark, data_dir, BINARY), BINARY, features
    ).vocabulary


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and TF-IDF weight of each vocabulary term in each binary corpus row."""
    data = read_training_set(spark, data_dir, BINARY)
    weights_df = term_weights(data.parts, data.vocabulary, data.features)
    return weights_df.select(
        "topic", "origin", "row_id", "block", "term", "tf", "weight"
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse vector of every binary corpus row for each of the four feature sets."""
    data = read_training_set(spark, data_dir, BINARY, folds=None)
    return vectorize(data.parts, data.vocabulary, data.features).select(
        "feature_set", "topic", "origin", "row_id", "n_features", "indices", "weights"
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the vocabulary coverage of each ordinal corpus, including its uncovered row count."""
    data = read_training_set(spark, data_dir, ORDINAL, *BLOCKS, folds=None)
    with data.shuffled_once() as subsets:
        return checkpoint(_summarize_coverage(subsets))


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct term count per ordinal topic and block, for sizing vocabularies."""
    train_df = in_frequent_topics(
        repartition_small_scan(
            filter_valid_rows(read_train(spark, data_dir, ORDINAL), ORDINAL)
        )
    )
    tokens_df = tokens(
        to_documents(train_df), read_features(spark, data_dir), keep_empty=True
    )
    return distinct_terms(tokens_df, ["topic", "block"])


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Estimate the most frequent terms per ordinal label, e.g. to find stop word candidates."""
    labeled_df = repartition_small_scan(
        filter_on_scale(read_train(spark, data_dir, ORDINAL), ORDINAL)
    )
    tokens_df = tokens(to_documents(labeled_df), read_features(spark, data_dir, "text"))
    return frequent_terms(tokens_df, ["label"], min_share)


def _summarize_coverage(subsets: Sequence[TrainingSet]) -> DataFrame:
    vectors_df = union_all(
        vectorize(data.parts, data.vocabulary, data.features) for data in subsets
    )
    row_counts_df = vectors_df.groupBy(
        "topic", F.col("feature_set").alias("block")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.size("indices") == 0).alias("n_rows_uncovered"),
    )
    token_counts_df = union_all(
        _count_tokens(data, block) for data in subsets for block in BLOCKS
    )
    vocab_stats_df = (
        union_all(data.vocabulary for data in subsets)
        .groupBy(_TOPIC_BLOCK_KEYS)
        .agg(
            F.count("*").alias("vocabulary_size"),
            F.sum("total").alias("n_covered_tokens"),
        )
    )
    report_df = (
        row_counts_df.join(token_counts_df, _TOPIC_BLOCK_KEYS, "left")
        .join(vocab_stats_df, _TOPIC_BLOCK_KEYS, "left")
        .fillna(0)
    )
    count_cols = [
        "n_tokens",
        "n_terms",
        "vocabulary_size",
        "n_covered_tokens",
        "n_rows_uncovered",
    ]
    return report_df.select(*_TOPIC_BLOCK_KEYS, "n_rows", *count_cols)


def _count_tokens(data: TrainingSet, block: str) -> DataFrame:
    """Compute `n_tokens` and `n_terms` per topic for one block, partitioned by the join keys.

    A topic held in a single partition is aggregated without a shuffle, so one task holds both its
    partial and final term counts. Processing each block in separate tasks limits that memory use.
    """
    tokens_df = tokens(data.documents, replace(data.features, sets=(block,)))
    grouped_terms = (
        tokens_df.groupBy(*_TOPIC_BLOCK_KEYS, "term").count().groupBy(_TOPIC_BLOCK_KEYS)
    )
    counts_df = grouped_terms.agg(
        F.sum("count").alias("n_tokens"), F.count("*").alias("n_terms")
    )
    return counts_df.repartition(*_TOPIC_BLOCK_KEYS)
