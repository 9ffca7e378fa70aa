"""Build the standard corpora and training sets from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicmood.operators.corpus import build_corpus
from topicmood.operators.features import FEATURE_SETS, FeatureConfig
from topicmood.operators.training import TrainingSet
from topicmood.runtime import run_concurrently
from topicmood.scales import NUM_FOLDS, SentimentScale
from topicmood.sources.stop_words import read_stop_words
from topicmood.sources.tables import read_pool, read_train


def read_features(spark: SparkSession, data_dir: str, *sets: str) -> FeatureConfig:
    """Configure the given feature sets (default: all four) with the stop words in `data_dir`."""
    return FeatureConfig(read_stop_words(spark, data_dir), sets or tuple(FEATURE_SETS))


def read_corpus(
    spark: SparkSession, data_dir: str, scale: SentimentScale, borrow: bool = True
) -> DataFrame:
    """Build each topic's corpus, adding the scale's default share of pool rows if `borrow` is True."""
    pool = read_pool(spark, data_dir, scale) if borrow else None
    return build_corpus(read_train(spark, data_dir, scale), pool, scale)


def read_training_set(
    spark: SparkSession,
    data_dir: str,
    scale: SentimentScale,
    *sets: str,
    borrow: bool = True,
    folds: int | None = NUM_FOLDS,
) -> TrainingSet:
    """Combine `read_corpus` and `read_features`. If `folds` is None, models train on all rows."""
    corpus, feature_config = run_concurrently(
        spark,
        lambda: read_corpus(spark, data_dir, scale, borrow),
        lambda: read_features(spark, data_dir, *sets),
    )
    return TrainingSet.of_corpus(corpus, scale, feature_config, folds)
