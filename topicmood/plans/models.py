"""Fit each classifier's cross-validation models and compute their held-out predictions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicmood.kernels.trees import TreeSpec
from topicmood.operators.logistic import LogisticRegression, with_coefficients
from topicmood.operators.naive_bayes import NaiveBayes, class_index, term_parameters
from topicmood.operators.trees import DecisionTree, TreeEnsemble
from topicmood.plans.inputs import read_training_set
from topicmood.runtime import run_concurrently, union_all
from topicmood.scales import BINARY, ORDINAL

_CORPUS_ROW_COLUMNS = ("topic", "origin", "row_id", "fold", "label")
_NODE_COLUMNS = (
    "topic",
    "fold",
    "node_id",
    "n_rows",
    "prediction",
    "block",
    "term",
    "threshold",
    "gain",
)


def nb_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit binary Naive Bayes on text features per topic and fold, and return its parameters."""
    model = NaiveBayes().fit(read_training_set(spark, data_dir, BINARY, "text"))
    parameters = term_parameters(model.with_parameters())
    return parameters.select("topic", "fold", "label", "term", "log_prior", "log_theta")


def nb_predict_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out binary Naive Bayes prediction and log score per row and feature set."""
    predictions = NaiveBayes().held_out(read_training_set(spark, data_dir, BINARY))
    return predictions.select(
        "feature_set", *_CORPUS_ROW_COLUMNS, "prediction", "score"
    )


def nb_predict_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out ordinal Naive Bayes prediction per row and feature set.

    `class_index` is what MLlib's Naive Bayes would return: the prediction's index among the labels
    seen in training, which differs from the label when a lower label is missing.
    """
    predictions = NaiveBayes().held_out(read_training_set(spark, data_dir, ORDINAL))
    class_index_col = class_index(ORDINAL).alias("class_index")
    return predictions.select(
        "feature_set", *_CORPUS_ROW_COLUMNS, "prediction", class_index_col
    )


def tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an ordinal tree on the `both` feature set per topic and fold, and return its nodes."""
    nodes = (
        DecisionTree()
        .fit(read_training_set(spark, data_dir, ORDINAL, "both"))
        .describe()
    )
    return nodes.select(*_NODE_COLUMNS)


def tree_quantile_fit(
    spark: SparkSession, data_dir: str, bin_counts: Sequence[int] = (2, 4, 32)
) -> DataFrame:
    """Like `tree_fit`, but split at quantiles of each feature's weights, for each `max_bins`."""
    ensemble = TreeEnsemble(tuple(map(TreeSpec, bin_counts)))
    training_set = read_training_set(spark, data_dir, ORDINAL, "both")
    with training_set.shuffled_once("fold", "label") as shards:
        models = run_concurrently(
            spark, *[partial(ensemble.fit, shard) for shard in shards]
        )
    nodes = union_all(model.describe() for model in models)
    return nodes.select(
        F.lit([*bin_counts])[F.col("member")].alias("max_bins"), *_NODE_COLUMNS
    )


def tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out ordinal decision tree prediction and leaf node for each row."""
    predictions = DecisionTree().held_out(
        read_training_set(spark, data_dir, ORDINAL, "both")
    )
    return predictions.select(*_CORPUS_ROW_COLUMNS, "node_id", "prediction")


def tree_term_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's split count and share of impurity decrease over a topic's ten trees."""
    splits = tree_fit(spark, data_dir).filter("gain IS NOT NULL").repartition("topic")
    term_stats = splits.groupBy("topic", "block", "term").agg(
        F.count("*").alias("n_splits"),
        F.count_distinct("fold").alias("n_trees"),
        F.expr("sum(n_rows * gain) AS importance"),
    )
    topic_total = F.sum("importance").over(Window.partitionBy("topic"))
    return term_stats.withColumn("importance", F.col("importance") / topic_total)


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unregularised logistic regression on the text of each topic's full binary corpus."""
    training_set = read_training_set(spark, data_dir, BINARY, "text", folds=None)
    row_counts = training_set.documents.groupBy("topic").agg(
        F.count("*").alias("n_rows")
    )
    models_df = with_coefficients(LogisticRegression().fit(training_set)).join(
        row_counts, "topic"
    )
    return models_df.select(
        "topic",
        "n_rows",
        "n_features",
        "intercept",
        "coefficients",
        "log_loss",
        "iterations",
    )


def logistic_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out binary logistic regression probability and prediction for each row."""
    predictions = LogisticRegression().held_out(
        read_training_set(spark, data_dir, BINARY, "text")
    )
    probability = F.col("probabilities")[1].alias("probability")
    return predictions.select(
        *_CORPUS_ROW_COLUMNS, probability, "prediction", "train_log_loss"
    )
