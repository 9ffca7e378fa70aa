"""Running a `pyspark.ml` pipeline for all topics at once.

MLlib fits one model per call, which would require looping over topics and folds. Instead,
transformers run unchanged on all rows, and estimators are mapped to grouped operators with the
same parameters. Stages and parameters with no grouped equivalent raise `ValueError`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer, classification
from pyspark.ml.feature import IDF, CountVectorizer, VectorAssembler
from pyspark.ml.param import Params
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmood.operators.features import FeatureConfig, row_columns
from topicmood.operators.forests import RandomForest
from topicmood.operators.logistic import LogisticRegression
from topicmood.operators.naive_bayes import NaiveBayes
from topicmood.operators.training import Classifier
from topicmood.operators.trees import DecisionTree

Stages = Pipeline | Sequence[Estimator | Transformer]

_FEATURE_STAGE_TYPES = (CountVectorizer, IDF, VectorAssembler)
_TREE_SETTINGS = ("maxDepth", "maxBins", "seed")


@dataclass(frozen=True)
class GroupedPipeline:
    """A pipeline split into stages that produce `token_columns` and the `features` fitted on them."""

    tokenizers: tuple[Transformer, ...]
    token_columns: tuple[str, ...]
    features: FeatureConfig

    @classmethod
    def of(cls, stages: Stages, default_features: FeatureConfig) -> GroupedPipeline:
        """Convert a pipeline that outputs term counts, TF-IDF, or two such vectors assembled.

        A pipeline without feature stages must output a `tokens` column and uses `default_features`.
        """
        stages = stages.getStages() if isinstance(stages, Pipeline) else list(stages)
        for stage in stages:
            if not isinstance(stage, (Transformer, *_FEATURE_STAGE_TYPES)):
                raise ValueError(f"{_stage_name(stage)} can't be fitted per topic")
        tokenizers = tuple(
            stage for stage in stages if not isinstance(stage, _FEATURE_STAGE_TYPES)
        )
        producers = {
            stage.getOutputCol(): stage
            for stage in stages
            if isinstance(stage, _FEATURE_STAGE_TYPES)
        }
        if not producers:
            return cls(
                tokenizers, ("tokens",), replace(default_features, sets=("text",))
            )

        last_stage = stages[-1]
        is_assembled = isinstance(last_stage, VectorAssembler)
        vectorizers = (
            [producers.get(name) for name in last_stage.getInputCols()]
            if is_assembled
            else [last_stage]
        )
        columns, configs = zip(
            *[
                _trace_feature_lineage(vectorizer, producers)
                for vectorizer in vectorizers
            ]
        )
        if len(columns) > 2 or len(set(configs)) > 1:
            raise ValueError(
                "at most two vectors, with equal settings, can be assembled"
            )
        feature_sets = ("both",) if len(columns) == 2 else ("text",)
        return cls(tokenizers, columns, replace(configs[0], sets=feature_sets))

    def tokenize(self, documents: DataFrame) -> DataFrame:
        """Run the tokenizers and alias their output columns to the feature block names."""
        transformed = PipelineModel(list(self.tokenizers)).transform(documents)
        column_block_pairs = zip(self.token_columns, self.features.blocks)
        blocks = [F.col(column).alias(block) for column, block in column_block_pairs]
        return transformed.select(*row_columns(documents), *blocks)


def to_grouped_classifier(estimator: Estimator | Classifier) -> Classifier:
    """Convert an MLlib classifier to its grouped equivalent. Grouped classifiers are returned as is."""
    match estimator:
        case classification.NaiveBayes():
            _validate_params(estimator, "smoothing")
            return NaiveBayes(estimator.getSmoothing())
        case classification.DecisionTreeClassifier():
            _validate_params(estimator, *_TREE_SETTINGS)
            return DecisionTree(estimator.getMaxDepth(), estimator.getMaxBins())
        case classification.RandomForestClassifier():
            return _convert_random_forest(estimator)
        case classification.LogisticRegression():
            _validate_params(estimator, "maxIter", "regParam", "elasticNetParam")
            penalty = estimator.getRegParam(), estimator.getElasticNetParam()
            return LogisticRegression(estimator.getMaxIter(), *penalty)
        case Estimator():
            raise ValueError(f"{_stage_name(estimator)} can't be fitted per topic")
    return estimator


def _convert_random_forest(
    estimator: classification.RandomForestClassifier,
) -> RandomForest:
    """Convert an MLlib random forest to its grouped equivalent.

    Random sampling differs from MLlib's, and the trees use hard voting rather than soft voting.
    """
    subsample_by_strategy = {
        "auto": estimator.getNumTrees() > 1,
        "sqrt": True,
        "all": False,
    }
    strategy = estimator.getFeatureSubsetStrategy().lower()
    extra_params = (
        ["featureSubsetStrategy"] if strategy in subsample_by_strategy else []
    )
    _validate_params(estimator, *_TREE_SETTINGS, "numTrees", "bootstrap", *extra_params)
    size_params = (
        estimator.getNumTrees(),
        estimator.getMaxDepth(),
        estimator.getMaxBins(),
    )
    # MLlib's default seed is a string hash, which varies between Python processes.
    seed = estimator.getSeed() if estimator.isSet("seed") else 0
    return RandomForest(
        *size_params, estimator.getBootstrap(), subsample_by_strategy[strategy], seed
    )


def _trace_feature_lineage(
    stage: Params | None, producers: dict[str, Params]
) -> tuple[str, FeatureConfig]:
    """Return the source token column and the feature config of a stage's output vector."""
    use_idf = isinstance(stage, IDF)
    if use_idf:
        _validate_params(stage)
        stage = producers.get(stage.getInputCol())
    if not isinstance(stage, CountVectorizer):
        raise ValueError(
            "features must come straight from a CountVectorizer, or its IDF"
        )
    _validate_params(stage, "minDF", "vocabSize")
    if stage.getMinDF() % 1:
        raise ValueError("minDF must be a whole number of documents")
    settings = {"min_df": int(stage.getMinDF()), "max_terms": stage.getVocabSize()}
    return stage.getInputCol(), FeatureConfig(**settings, use_idf=use_idf)


def _validate_params(stage: Params, *supported: str) -> None:
    """Raise if any parameter other than `supported` or a column name has a non-default value."""
    defaults = {
        param.name: value for param, value in type(stage)().extractParamMap().items()
    }
    allowed = {
        *supported,
        "inputCol",
        "outputCol",
        "featuresCol",
        "labelCol",
        "predictionCol",
    }
    for param, value in stage.extractParamMap().items():
        if param.name not in allowed and value != defaults.get(param.name):
            raise ValueError(
                f"{_stage_name(stage)} with {param.name}={value} can't be fitted per topic"
            )


def _stage_name(stage: object) -> str:
    return type(stage).__name__
