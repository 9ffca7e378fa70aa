"""Augment training text with key phrases and measure the effect on accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmood.operators.augmentation import (
    augmented_occurrences,
    variant_count,
    explode_subsets,
    rows_over_word_limit,
    generate_variants,
    with_key_words,
)
from topicmood.operators.corpus import build_corpus
from topicmood.operators.features import count_terms, select_terms
from topicmood.operators.label_counts import label_counts, with_cell
from topicmood.operators.metrics import topic_scores
from topicmood.operators.naive_bayes import NaiveBayesModel
from topicmood.operators.training import TrainingSet, corpus_documents
from topicmood.plans.inputs import read_features
from topicmood.plans.preparation import filter_polar_messages
from topicmood.runtime import (
    checkpoint,
    run_concurrently,
    make_scratch_path,
    repartition_small_scan,
    union_all,
)
from topicmood.scales import BINARY, NUM_FOLDS
from topicmood.sources.store import save
from topicmood.sources.tables import read_table


def split_key_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each message's key phrases into keywords, preserving their order and original form."""
    phrases = read_table(spark, data_dir, "message_phrases")
    return with_key_words(phrases).select("row_id", "words", "n_words")


def key_word_subsets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every non-empty subset of each message's keywords, numbered by ascending size.

    Messages over the keyword limit are written to `quarantine` instead.
    """
    output_dir = output_dir or make_scratch_path(spark, "key-word-subsets")
    keywords = split_key_phrases(spark, data_dir)
    save(rows_over_word_limit(keywords), f"{output_dir}/quarantine")
    return explode_subsets(repartition_small_scan(keywords)).select(
        "row_id", "subset_no", "subset_size", "words"
    )


def augment_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each keyword subset to its polar message and write the cleaned text to `variants`.

    Messages over the keyword limit are written to `quarantine` instead.
    """
    output_dir = output_dir or make_scratch_path(spark, "augmented")
    messages = filter_polar_messages(spark, data_dir)
    messages = checkpoint(messages.join(split_key_phrases(spark, data_dir), "row_id"))
    variants = generate_variants(repartition_small_scan(messages)).select(
        "row_id", "variant_no", "topic", "polarity", "variant"
    )
    saved_variants, _ = run_concurrently(
        spark,
        lambda: save(variants, f"{output_dir}/variants"),
        lambda: save(rows_over_word_limit(messages), f"{output_dir}/quarantine"),
    )
    return saved_variants


def augmentation_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Naive Bayes accuracy per topic when training with and without keyword variants.

    Only original messages are used to build the vocabulary and to evaluate. To prevent leakage, a
    variant shares its original's fold, so it never trains the model that predicts that original.
    """
    originals = filter_polar_messages(spark, data_dir).selectExpr(
        "*",
        "CASE polarity WHEN 'negative' THEN 0 WHEN 'positive' THEN 1 END AS label",
        "'' AS categories",
        "'' AS concepts",
    )
    features = read_features(spark, data_dir, "text")
    documents = corpus_documents(build_corpus(originals, None, BINARY), features)
    phrases = read_table(spark, data_dir, "message_phrases")
    data = TrainingSet(documents.join(phrases, "row_id", "left"), BINARY, features)
    documents = with_key_words(data.documents)

    training_modes = ("plain", "augmented")
    counts = count_terms(
        augmented_occurrences(with_cell(documents, BINARY, NUM_FOLDS), features),
        data.by,
        F.sum("plain").alias("plain_total"),
        *[
            label_counts(BINARY, NUM_FOLDS, weight=mode).alias(mode)
            for mode in training_modes
        ],
    )
    terms = select_terms(
        counts.withColumn("total", F.col("plain_total")), data.by, features
    )
    predictions = union_all(
        NaiveBayesModel(
            terms.withColumn("counts", F.col(mode)), BINARY, features, folds=NUM_FOLDS
        )
        .predict(data.parts)
        .withColumn("training", F.lit(mode))
        for mode in training_modes
    )
    by_topic = topic_scores(predictions, ["training"], BINARY).groupBy(
        "topic", "n_rows"
    )
    accuracies = by_topic.agg(
        F.expr("max(if(training = 'plain', accuracy, NULL)) AS plain_accuracy"),
        F.expr("max(if(training = 'augmented', accuracy, NULL)) AS augmented_accuracy"),
    )
    variant_counts = documents.groupBy("topic").agg(
        F.sum(variant_count()).alias("n_variants")
    )
    return accuracies.join(variant_counts, "topic").select(
        "topic", "n_rows", "n_variants", "plain_accuracy", "augmented_accuracy"
    )
