"""Train and persist each topic's final model, and use it to classify new messages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmood.operators.choices import SelectedModels, select_best_setups
from topicmood.operators.estimates import approx_quantiles
from topicmood.operators.forests import RandomForest, count_votes
from topicmood.operators.messages import RAW_COLUMNS
from topicmood.operators.metrics import topic_scores
from topicmood.operators.naive_bayes import (
    NaiveBayes,
    NaiveBayesModel,
    confidence,
    term_parameters,
)
from topicmood.operators.ordering import top_n_per_group
from topicmood.operators.training import Model, classify_once, predict_held_out_by_model
from topicmood.operators.trees import DecisionTree
from topicmood.plans.inputs import read_training_set
from topicmood.runtime import run_concurrently, make_scratch_path, union_all
from topicmood.scales import BINARY, ORDINAL
from topicmood.sources.model_store import ModelStore
from topicmood.sources.store import StoredTable, save
from topicmood.sources.tables import read_table

# Log odds at or below this threshold are floating-point noise and indicate neither label.
MIN_LOG_ODDS = 1e-6

_DELIVERY_COLUMNS = ("delivery_id", "message_id", "topic")


def nb_final_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit binary Naive Bayes on each full corpus, save it to `models` and return its parameters.

    Existing models are preserved for topics that are absent from the training data.
    """
    output_dir = output_dir or make_scratch_path(spark, "binary-models")
    stored_model = store_binary_models(
        spark, data_dir, f"{output_dir}/models"
    ).load_naive_bayes()
    return term_parameters(stored_model.terms).select(
        "topic", "label", "block", "term", "idf", "n_class", "log_prior", "log_theta"
    )


def indicative_terms(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return each label's top terms by log odds, for topics whose final model saw both labels."""
    terms = _fit_binary_models(spark, data_dir).with_parameters()
    log_odds_df = terms.filter("array_min(n_class) > 0").selectExpr(
        "topic",
        "int(log_theta[1] > log_theta[0]) AS label",
        "block",
        "term",
        "abs(log_theta[1] - log_theta[0]) AS log_odds",
    )
    informative_terms = log_odds_df.filter(F.col("log_odds") > MIN_LOG_ODDS)
    order_by = [F.round("log_odds", 6).desc(), "block", "term"]
    top_terms = top_n_per_group(
        informative_terms, ["topic", "label"], order_by, top, "place"
    )
    return top_terms.select("topic", "label", "place", "block", "term", "log_odds")


def score_feed_binary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save binary `models`, classify the feed and upsert the results into `scores`."""
    output_dir = output_dir or make_scratch_path(spark, "binary-scores")
    models = store_binary_models(spark, data_dir, f"{output_dir}/models")
    scored = score_deliveries(read_table(spark, data_dir, "message_feed"), models)
    return upsert_deliveries(scored, f"{output_dir}/scores")


def score_feed_ordinal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save an ordinal tree per topic to `models` and upsert feed predictions into `ratings`."""
    output_dir = output_dir or make_scratch_path(spark, "ordinal-scores")
    trees = DecisionTree().fit(
        read_training_set(spark, data_dir, ORDINAL, "both", folds=None)
    )
    models = ModelStore(spark, f"{output_dir}/models").save_trees(trees)
    ratings = rate_deliveries(read_table(spark, data_dir, "message_feed"), models)
    return upsert_deliveries(ratings, f"{output_dir}/ratings")


def forest_feed_rating(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: RandomForest = RandomForest(),
) -> DataFrame:
    """Save an ordinal forest per topic to `models` and upsert feed predictions into `ratings`.

    Unlike a single tree, a random forest provides a confidence score, so low-confidence ratings
    can be routed to manual review.
    """
    output_dir = output_dir or make_scratch_path(spark, "forest-ratings")
    forest_model = forest.fit(
        read_training_set(spark, data_dir, ORDINAL, "both", folds=None)
    )
    models = ModelStore(spark, f"{output_dir}/models").save_trees(forest_model)
    ratings = rate_by_forests(read_table(spark, data_dir, "message_feed"), models)
    return upsert_deliveries(ratings, f"{output_dir}/ratings")


def best_model_feed_rating(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the best feature set and classifier per ordinal topic and use them to rate the feed.

    Overwrites four tables: `setups` (cross-validation errors of every configuration), `winners`
    (the best configuration per topic), `models` (those configurations retrained on the full
    corpora) and `ratings` (the saved models' predictions for the feed).
    """
    output_dir = output_dir or make_scratch_path(spark, "best-models")
    training_set = read_training_set(spark, data_dir, ORDINAL)
    classifiers = (NaiveBayes(), DecisionTree())
    models = ModelStore(spark, f"{output_dir}/models")
    with training_set.shuffled_once("fold", "label") as shards:
        predictions = union_all(
            predict_held_out_by_model(shard, classifiers) for shard in shards
        )
        cv_errors = topic_scores(predictions, ["feature_set", "model"], ORDINAL)
        best_setups = save(
            select_best_setups(save(cv_errors, f"{output_dir}/setups")),
            f"{output_dir}/winners",
        )
        retrain_jobs = [
            partial(SelectedModels.retrain, shard, best_setups, *classifiers)
            for shard in shards
        ]
        models.replace_with_chosen(
            SelectedModels.combined(run_concurrently(spark, *retrain_jobs))
        )
    ratings = rate_by_best_models(read_table(spark, data_dir, "message_feed"), models)
    return (
        StoredTable(spark, f"{output_dir}/ratings", key=["delivery_id"])
        .replace(ratings)
        .read()
    )


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-topic confidence quantiles on the feed, for setting manual review thresholds."""
    feed = read_table(spark, data_dir, "message_feed")
    scored = _classify_feed(_fit_binary_models(spark, data_dir), feed)
    scored = scored.filter("prediction IS NOT NULL").withColumn(
        "confidence", confidence(BINARY)
    )
    quantiles = approx_quantiles(scored, ["topic"], "confidence", (10, 25, 50, 75, 90))
    return quantiles.selectExpr("topic", "percent", "n_rows AS n_scored", "confidence")


def store_binary_models(spark: SparkSession, data_dir: str, path: str) -> ModelStore:
    """Train the final binary models and save them to `path`."""
    return ModelStore(spark, path).save_naive_bayes(_fit_binary_models(spark, data_dir))


def score_deliveries(feed: DataFrame, models: ModelStore) -> DataFrame:
    """Return each delivery's Naive Bayes `prediction` and `confidence` (null if no topic model)."""
    model = models.load_naive_bayes()
    return _classify_feed(model, feed).select(
        *_DELIVERY_COLUMNS,
        (F.col("prediction") - model.scale.shift).alias("prediction"),
        confidence(model.scale).alias("confidence"),
    )


def rate_deliveries(feed: DataFrame, models: ModelStore) -> DataFrame:
    """Return each delivery's leaf `node_id` and ordinal `rating` (null if its topic has no tree)."""
    predictions = _classify_feed(models.load_trees(), feed)
    return predictions.selectExpr(
        *_DELIVERY_COLUMNS, "node_id", f"prediction - {ORDINAL.shift} AS rating"
    )


def rate_by_forests(feed: DataFrame, models: ModelStore) -> DataFrame:
    """Return each delivery's `votes` for ratings -2 to 2, top-voted `rating` and `confidence`.

    `confidence` is that rating's share of the votes. Ties resolve to the lowest rating. All three
    columns are null if the delivery's topic has no forest.
    """
    predictions = _classify_feed(models.load_trees(), feed).withColumn(
        "votes", count_votes(ORDINAL)
    )
    confidence_expr = "array_max(votes) / array_size(member_predictions) AS confidence"
    return predictions.selectExpr(
        *_DELIVERY_COLUMNS,
        "votes",
        f"prediction - {ORDINAL.shift} AS rating",
        confidence_expr,
    )


def rate_by_best_models(feed: DataFrame, models: ModelStore) -> DataFrame:
    """Return each delivery's `rating` and its topic's selected configuration (null if no model)."""
    selected_models = models.load_chosen()
    predictions = selected_models.classify_once(
        feed.select(*_DELIVERY_COLUMNS, *RAW_COLUMNS), "delivery_id"
    )
    rating_expr = f"prediction - {selected_models.bayes.scale.shift} AS rating"
    return predictions.selectExpr(
        *_DELIVERY_COLUMNS, "feature_set", "model", "cv_micro_mae", rating_expr
    )


def upsert_deliveries(results: DataFrame, path: str) -> DataFrame:
    """Upsert results into the table at `path` on `delivery_id`, so that reruns are idempotent."""
    return (
        StoredTable(results.sparkSession, path, key=["delivery_id"])
        .upsert(results)
        .read()
    )


def _fit_binary_models(spark: SparkSession, data_dir: str) -> NaiveBayesModel:
    return NaiveBayes().fit(
        read_training_set(spark, data_dir, BINARY, "both", folds=None)
    )


def _classify_feed(model: Model, feed: DataFrame) -> DataFrame:
    return classify_once(
        model, feed.select(*_DELIVERY_COLUMNS, *RAW_COLUMNS), "delivery_id"
    )
