"""Model evaluation: per-fold and per-topic metrics, cross-validation variants and holdout tests."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import NGram, RegexTokenizer, SQLTransformer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicmood.operators.corpus import split_counts, stratify_folds
from topicmood.operators.features import IS_DOCUMENT_COUNT, FeatureConfig
from topicmood.operators.messages import labelled_rows, to_documents
from topicmood.operators.metrics import (
    BINARY_METRICS,
    ORDINAL_METRICS,
    binary_scores,
    ordinal_scores,
    topic_scores,
)
from topicmood.operators.mllib import GroupedPipeline, Stages, to_grouped_classifier
from topicmood.operators.naive_bayes import NaiveBayes
from topicmood.operators.training import (
    Classifier,
    TrainingSet,
    classify,
    corpus_documents,
    predict_held_out_by_model,
)
from topicmood.operators.trees import DecisionTree
from topicmood.plans.inputs import read_corpus, read_features, read_training_set
from topicmood.plans.models import nb_predict_binary, nb_predict_ordinal
from topicmood.runtime import run_concurrently, repartition_small_scan, union_all
from topicmood.scales import BINARY, NUM_FOLDS, ORDINAL, SCALES, SentimentScale
from topicmood.sources.tables import read_pool, read_train

_FOLD_KEY = ("feature_set", "topic", "fold")


def binary_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binary Naive Bayes confusion counts and metrics per feature set, topic and fold."""
    return binary_scores(nb_predict_binary(spark, data_dir), _FOLD_KEY).drop("n_rows")


def ordinal_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ordinal Naive Bayes mean absolute errors per feature set, topic and fold."""
    return ordinal_scores(nb_predict_ordinal(spark, data_dir), _FOLD_KEY, ORDINAL).drop(
        "n_right"
    )


def cross_validate_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate Naive Bayes on the text of each topic's own binary rows, without borrowing."""
    data = read_training_set(spark, data_dir, BINARY, "text", borrow=False)
    return topic_scores(NaiveBayes().held_out(data), [], BINARY)


def cross_validate_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Naive Bayes and a decision tree on the text and concepts of each topic's own rows."""
    data = read_training_set(spark, data_dir, ORDINAL, "text_con", borrow=False)
    predictions = predict_held_out_by_model(data, [NaiveBayes(), DecisionTree()])
    scores = topic_scores(predictions, ["model"], ORDINAL)
    return scores.select("topic", "model", "n_rows", *ORDINAL_METRICS)


def custom_model_cross_validation(
    spark: SparkSession,
    data_dir: str,
    stages: Stages | None = None,
    classifier: Classifier | Estimator | None = None,
    scales: Sequence[SentimentScale] = SCALES,
) -> DataFrame:
    """Cross-validate the caller's features and classifier on the standard corpora and folds.

    `stages` is a `pyspark.ml` pipeline over `text`, `text_cat` or `text_con`, and defaults to text
    unigrams and bigrams. See `operators.mllib` for the supported stages and MLlib classifiers.
    Returns one row per `task` and topic, with nulls for the other scale's metrics.
    """
    stages = _build_ngram_stages() if stages is None else stages
    pipeline = GroupedPipeline.of(stages, read_features(spark, data_dir))
    classifier = to_grouped_classifier(classifier or NaiveBayes())
    features = pipeline.features

    def cross_validate(scale: SentimentScale, documents: DataFrame) -> DataFrame:
        predictions = predict_held_out_by_model(
            TrainingSet(documents, scale, features), [classifier]
        )
        scores = topic_scores(predictions, ["model"], scale)
        return scores.select(F.lit(scale.name).alias("task"), "*")

    jobs = []
    corpora = run_concurrently(
        spark, *[partial(read_corpus, spark, data_dir, s) for s in scales]
    )
    for scale, corpus in zip(scales, corpora):
        documents = pipeline.tokenize(corpus_documents(corpus, FeatureConfig()))
        jobs.append(partial(cross_validate, scale, documents))
    return union_all(run_concurrently(spark, *jobs))


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a baseline that always predicts the most frequent training label."""

    def score_baseline(scale: SentimentScale) -> DataFrame:
        frequency_window = Window.partitionBy("topic", "fold").orderBy(
            F.desc("n_train"), "label"
        )
        predictions = split_counts(read_corpus(spark, data_dir, scale)).withColumns(
            {
                "prediction": F.first("label").over(frequency_window),
                "n_rows": F.col("n_test"),
            }
        )
        fold_scores = ordinal_scores(predictions, ["topic", "fold"], scale)
        return fold_scores.groupBy(F.lit(scale.name).alias("task"), "topic").agg(
            F.sum("n_rows").alias("n_rows"),
            F.avg(F.col("n_right") / F.col("n_rows")).alias("accuracy"),
            F.avg("micro_mae").alias("micro_mae"),
        )

    return union_all(
        run_concurrently(spark, *[partial(score_baseline, scale) for scale in SCALES])
    )


def stratified_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binary scores per topic using stratified folds.

    Contiguous folds, by contrast, may contain only one class.
    """
    corpus = stratify_folds(read_corpus(spark, data_dir, BINARY))
    data = TrainingSet.of_corpus(corpus, BINARY, read_features(spark, data_dir, "both"))
    return topic_scores(NaiveBayes().held_out(data), [], BINARY)


def per_fold_features_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binary scores per topic, fitting the vocabulary and IDF on training folds only."""
    features = read_features(spark, data_dir, "text")
    documents = corpus_documents(read_corpus(spark, data_dir, BINARY), features)
    data = TrainingSet(documents, BINARY, features, by=["topic", "fold"], folds=None)
    model = NaiveBayes().fit_on_other_folds(data, NUM_FOLDS)
    vocab_sizes = model.terms.groupBy("topic").agg(
        F.expr(
            f"count_if(NOT {IS_DOCUMENT_COUNT}) / {NUM_FOLDS} AS mean_vocabulary_size"
        )
    )
    return vocab_sizes.join(
        topic_scores(model.predict(data.parts), [], BINARY), "topic"
    ).drop("n_rows")


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on each topic's own binary rows and test on the pool rows of the same topic."""
    train_df = read_train(spark, data_dir, BINARY)
    features = read_features(spark, data_dir)
    model = NaiveBayes().fit(TrainingSet.of_own_rows(train_df, BINARY, features))
    test_df = repartition_small_scan(
        labelled_rows(read_pool(spark, data_dir, BINARY), BINARY)
    )
    predictions = classify(model, test_df).filter("prediction IS NOT NULL")
    train_sizes = model.terms.filter(IS_DOCUMENT_COUNT).selectExpr(
        "topic", "df AS n_train"
    )
    scores = binary_scores(predictions, ["feature_set", "topic"]).join(
        train_sizes, "topic"
    )
    return scores.selectExpr(
        "feature_set", "topic", "n_train", "n_rows AS n_test", *BINARY_METRICS
    )


def shared_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a single ordinal model across all topics and report its errors per pool topic.

    The model also covers topics that are too small or too new to have their own.
    """
    train_df, test_df = (
        repartition_small_scan(labelled_rows(df, ORDINAL)).withColumn(
            "everything", F.lit(0)
        )
        for df in (
            read_train(spark, data_dir, ORDINAL),
            read_pool(spark, data_dir, ORDINAL),
        )
    )
    features = read_features(spark, data_dir, "both")
    documents = to_documents(train_df, features.blocks)
    model = NaiveBayes().fit(
        TrainingSet(documents, ORDINAL, features, ["everything"], folds=None)
    )
    predictions = model.predict_in_place(to_documents(test_df, features.blocks))
    scores = ordinal_scores(predictions, ["topic"], ORDINAL)
    return scores.join(train_df.groupBy("topic").count(), "topic", "left").selectExpr(
        "topic", "coalesce(count, 0) AS n_train", "n_rows AS n_test", *ORDINAL_METRICS
    )


def _build_ngram_stages() -> list[Transformer]:
    return [
        RegexTokenizer(inputCol="text", outputCol="words"),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(
            statement="SELECT *, concat(words, pairs) AS tokens FROM __THIS__"
        ),
    ]
