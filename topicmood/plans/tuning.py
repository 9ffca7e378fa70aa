"""Hyperparameter tuning by cross-validation. Each sweep shares its data passes across settings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmood.kernels.splits import NO_FEATURE
from topicmood.operators.corpus import ORIGIN_OWN, build_corpora
from topicmood.operators.features import IS_DOCUMENT_COUNT
from topicmood.operators.label_counts import count_by_label
from topicmood.operators.metrics import (
    BINARY_METRICS,
    ORDINAL_METRICS,
    mark_most_accurate,
    overall_scores,
    topic_scores,
)
from topicmood.operators.naive_bayes import NaiveBayes
from topicmood.operators.training import TrainingSet, corpus_documents
from topicmood.operators.trees import DecisionTree
from topicmood.plans.inputs import read_features, read_training_set
from topicmood.runtime import checkpoint, run_concurrently, union_all
from topicmood.scales import BINARY, ORDINAL
from topicmood.sources.tables import read_pool, read_train


def pool_share_sweep(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (0, 20, 30, 40)
) -> DataFrame:
    """Compute binary metrics on text and category features for each pool share.

    This shows whether adding pool rows helps. The corpora differ between shares, so `own_accuracy`
    also evaluates each share on the topics' own rows only.
    """
    train_df = read_train(spark, data_dir, BINARY)
    pool_df = read_pool(spark, data_dir, BINARY)
    corpora_df = build_corpora(
        train_df, pool_df, BINARY, [percent / 100 for percent in percents]
    )
    corpora_df = corpora_df.withColumn(
        "share_percent", F.expr("int(rint(pool_share * 100))")
    )
    features = read_features(spark, data_dir, "text_cat")
    param_cols = ["share_percent"]
    documents_df = corpus_documents(corpora_df, features, *param_cols)
    data = TrainingSet(documents_df, BINARY, features, by=[*param_cols, "topic"])
    predictions_df = checkpoint(
        NaiveBayes()
        .held_out(data)
        .select(*data.by, "origin", "fold", "label", "prediction")
    )

    topic_stats_df = predictions_df.groupBy(*data.by).agg(
        F.expr(f"count_if(origin != '{ORIGIN_OWN}') AS n_borrowed"),
        F.expr(
            f"avg(if(origin = '{ORIGIN_OWN}', int(prediction = label), NULL)) AS own_accuracy"
        ),
    )
    share_stats_df = topic_stats_df.groupBy(param_cols).agg(
        F.sum("n_borrowed").alias("n_borrowed"),
        F.avg("own_accuracy").alias("own_accuracy"),
    )
    scores_df = overall_scores(
        topic_scores(predictions_df, param_cols, BINARY), param_cols, BINARY
    )
    return share_stats_df.join(
        scores_df.select(*param_cols, *BINARY_METRICS), param_cols
    )


def nb_grid_search(
    spark: SparkSession,
    data_dir: str,
    min_dfs: Sequence[int] = (2, 5, 10),
    smoothings: Sequence[float] = (0.25, 0.5, 1.0, 2.0),
) -> DataFrame:
    """Compute binary metrics on text features for each `min_df` and `smoothing` combination.

    The `best` column flags the most accurate combination.
    """
    data = read_training_set(spark, data_dir, BINARY, "text")
    param_cols = ["min_df", "smoothing"]
    counts_df = count_by_label(data.documents, BINARY, data.features, folds=data.folds)
    counts_df = checkpoint(
        counts_df.filter(f"df >= {min(min_dfs)} OR {IS_DOCUMENT_COUNT}")
    )

    def fit_predict(min_df: int) -> DataFrame:
        features = replace(data.features, min_df=min_df)
        model = NaiveBayes().fit_counts(counts_df, BINARY, features, folds=data.folds)
        return model.predict(data.parts, smoothings).withColumn("min_df", F.lit(min_df))

    predictions_df = union_all(
        run_concurrently(spark, *[partial(fit_predict, value) for value in min_dfs])
    )
    scores_df = overall_scores(
        topic_scores(predictions_df, param_cols, BINARY), param_cols, BINARY
    )
    return mark_most_accurate(scores_df, param_cols).select(
        *param_cols, *BINARY_METRICS, "best"
    )


def tree_depth_sweep(spark: SparkSession, data_dir: str, deepest: int = 8) -> DataFrame:
    """Compute ordinal metrics and tree sizes on text features for each max depth up to `deepest`.

    Splits don't depend on the depth limit, so the deepest trees are trained once and truncated at
    each depth.
    """
    data = read_training_set(spark, data_dir, ORDINAL, "text")
    param_cols = ["max_depth"]
    model = DecisionTree(deepest).fit(data)
    predictions_df = model.predict(data.parts, data.vectors).selectExpr(
        "topic",
        "fold",
        "label",
        "posexplode(path_predictions) AS (max_depth, prediction)",
    )
    scores_df = overall_scores(
        topic_scores(predictions_df, param_cols, ORDINAL), param_cols, ORDINAL
    )

    # A tree's leaf count is one plus the number of splits shallower than the depth limit.
    n_splits = (
        f"count_if(feature != {NO_FEATURE} AND node_id < shiftleft(1, max_depth))"
    )
    nodes_df = model.nodes.withColumn(
        "max_depth", F.expr(f"explode(sequence(0, {deepest}))")
    )
    sizes_df = nodes_df.groupBy(param_cols).agg(
        F.expr(f"1 + {n_splits} / count_if(node_id = 1) mean_leaves")
    )
    return sizes_df.join(scores_df.select(*param_cols, *ORDINAL_METRICS), param_cols)
