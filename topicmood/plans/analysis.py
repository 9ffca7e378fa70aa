"""Error analysis and statistical comparison of experiment results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicmood.operators.choices import select_best_setups
from topicmood.operators.corpus import ORIGIN_BORROWED, ORIGIN_OWN
from topicmood.operators.estimates import bootstrap_mean_intervals
from topicmood.operators.features import FEATURE_SETS
from topicmood.operators.metrics import METRIC_TOLERANCE, overall_scores, topic_scores
from topicmood.operators.naive_bayes import (
    SCORE_TOLERANCE,
    NaiveBayes,
    has_trained_label,
)
from topicmood.operators.ordering import top_n_per_group
from topicmood.operators.training import predict_held_out_by_model
from topicmood.plans.experiments import FIVE_POINT
from topicmood.plans.inputs import read_training_set
from topicmood.plans.models import nb_predict_binary
from topicmood.runtime import checkpoint, union_all
from topicmood.scales import BINARY, ORDINAL
from topicmood.sources.tables import read_train


def ordinal_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ordinal confusion matrix, separately for own and borrowed rows."""
    data = read_training_set(spark, data_dir, ORDINAL, "both")
    dimensions = {
        "model": [classifier.name for classifier in FIVE_POINT.classifiers],
        "origin": [ORIGIN_OWN, ORIGIN_BORROWED],
        "label": list(range(ORDINAL.size)),
        "prediction": list(range(ORDINAL.size)),
    }
    empty_cells = spark.sql("SELECT 0 AS n_rows")
    for name, values in dimensions.items():
        empty_cells = empty_cells.withColumn(name, F.explode(F.lit(values)))
    predictions = predict_held_out_by_model(data, FIVE_POINT.classifiers).selectExpr(
        *dimensions, "1 AS n_rows"
    )
    cells = union_all([predictions, empty_cells]).groupBy(*dimensions)
    cells = cells.agg(F.sum("n_rows").alias("n_rows"))
    label_total = F.sum("n_rows").over(Window.partitionBy("model", "origin", "label"))
    return cells.withColumn("share", F.try_divide("n_rows", label_total))


def best_setup_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the feature set and model with the lowest error for each ordinal topic.

    Ties go to the simpler setup.
    """
    data = read_training_set(spark, data_dir, ORDINAL)
    predictions = predict_held_out_by_model(data, FIVE_POINT.classifiers)
    return select_best_setups(
        topic_scores(predictions, ["feature_set", "model"], ORDINAL)
    )


def feature_set_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the binary accuracy gain from annotations over text alone, paired by topic."""
    per_topic = _binary_topic_scores(spark, data_dir)
    text_accuracy = (
        "max(if(feature_set = 'text', accuracy, NULL)) OVER (PARTITION BY topic)"
    )
    gains = per_topic.withColumn("gain", F.expr(f"accuracy - {text_accuracy}"))
    gains = gains.filter("feature_set != 'text'").withColumn(
        "gain", F.expr(_zero_if_tiny("gain"))
    )
    return gains.groupBy("feature_set").agg(
        F.expr("count_if(gain > 0) AS n_better"),
        F.expr("count_if(gain = 0) AS n_equal"),
        F.expr("count_if(gain < 0) AS n_worse"),
        F.expr(_zero_if_tiny("avg(gain)")).alias("mean_gain"),
        F.expr(_zero_if_tiny("stddev_samp(gain) / sqrt(count(*))")).alias("std_error"),
    )


def bootstrap_accuracy_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 95% confidence interval for overall binary accuracy per feature set.

    The bootstrap resamples topics.
    """
    per_topic = checkpoint(_binary_topic_scores(spark, data_dir))
    pivoted = (
        per_topic.groupBy("topic").pivot("feature_set", [*FEATURE_SETS]).max("accuracy")
    )
    intervals = bootstrap_mean_intervals(pivoted, "topic", [*FEATURE_SETS])
    overall = overall_scores(per_topic, ["feature_set"], BINARY)
    overall = overall.select("feature_set", "n_topics", "accuracy")
    return overall.join(
        intervals.withColumnRenamed("name", "feature_set"), "feature_set"
    )


def confident_errors(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return each topic's own rows that Naive Bayes misclassifies by the largest margin.

    These rows are likely to be mislabelled.
    """
    predictions = NaiveBayes().held_out(
        read_training_set(spark, data_dir, BINARY, "both")
    )
    own_rows = predictions.filter(F.col("origin") == ORIGIN_OWN)
    errors = own_rows.filter("prediction != label").filter(has_trained_label("label"))
    score_diff = "scores[prediction] - scores[label]"
    errors = errors.withColumn(
        "margin", F.expr(f"if({score_diff} < {SCORE_TOLERANCE}, 0D, {score_diff})")
    )
    top_errors = top_n_per_group(
        errors, ["topic"], [F.round("margin", 6).desc(), "row_id"], top, "place"
    )
    with_text = top_errors.join(
        read_train(spark, data_dir, BINARY).select("row_id", "text"), "row_id"
    )
    return with_text.select(
        "topic", "place", "row_id", "label", "prediction", "margin", "text"
    )


def _binary_topic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_scores(nb_predict_binary(spark, data_dir), ["feature_set"], BINARY)


def _zero_if_tiny(expr: str) -> str:
    return f"if(abs({expr}) <= {METRIC_TOLERANCE}, 0D, {expr})"
