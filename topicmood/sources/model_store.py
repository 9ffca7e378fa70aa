"""Storage for per-topic models, including everything needed to score without the training tables.

A topic's settings, vocabulary and parameters are stored in a single table keyed by topic. A save
therefore atomically replaces the full model of each topic it covers, leaving other topics as is.
"""

from __future__ import annotations

import json
from dataclasses import asdict, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmood.operators.choices import SelectedModels
from topicmood.operators.features import IS_DOCUMENT_COUNT, FeatureConfig
from topicmood.operators.lookup import LookupTable
from topicmood.operators.naive_bayes import NaiveBayes, NaiveBayesModel
from topicmood.operators.trees import TreeModel
from topicmood.runtime import union_all
from topicmood.scales import SentimentScale
from topicmood.sources.store import StoredTable


class ModelStore:
    """Stores one model type for many topics. All settings except the stop words are shared."""

    key = ("topic",)

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, self.key, partition_by=["kind"])

    def save_naive_bayes(self, model: NaiveBayesModel) -> ModelStore:
        """Save the term counts, IDF values and model parameters."""
        settings, tables = _serialize_bayes_model(model)
        topics_df = model.terms.filter(IS_DOCUMENT_COUNT)
        return self._upsert(self._stacked(model.features, settings, topics_df, tables))

    def load_naive_bayes(self) -> NaiveBayesModel:
        """Load models from a `ModelStore` or `CountStore`. `terms` holds `with_parameters` rows."""
        settings = self._settings()
        scale = SentimentScale(
            **{**settings["scale"], "labels": tuple(settings["scale"]["labels"])}
        )
        if "min_rows" not in settings:
            terms_df = self._rows("terms").drop("stop_words")
            return NaiveBayesModel(
                terms_df, scale, _features(settings), settings["smoothing"]
            )
        counts_df = self._rows("counts").drop("stop_words")
        eligible_df = counts_df.filter(
            f"{IS_DOCUMENT_COUNT} AND df >= {settings['min_rows']}"
        )
        counts_df = LookupTable(eligible_df.select("topic"), ["topic"]).join(
            counts_df, spread_by=["term"]
        )
        model = NaiveBayes(settings["smoothing"]).fit_counts(
            counts_df, scale, _features(settings)
        )
        return replace(model, terms=model.with_parameters())

    def save_trees(self, model: TreeModel) -> ModelStore:
        """Save the tree or forest nodes and the vocabularies they reference."""
        settings, tables = _serialize_tree_model(model)
        topics_df = model.nodes.filter("node_id = 1")
        return self._upsert(self._stacked(model.features, settings, topics_df, tables))

    def load_trees(self) -> TreeModel:
        settings = self._settings()
        nodes_df = self._rows("nodes").drop("block", "term")
        if "member" not in nodes_df.columns:
            nodes_df = nodes_df.withColumn("member", F.lit(0))
        vocabulary_df = self._rows("vocabulary")
        return TreeModel(
            nodes_df, vocabulary_df, _features(settings), settings["max_depth"]
        )

    def replace_with_chosen(self, models: SelectedModels) -> ModelStore:
        """Overwrite the store with each topic's model selection and its Bayes or tree model."""
        bayes_settings, bayes_tables = _serialize_bayes_model(models.bayes)
        tree_settings, tree_tables = _serialize_tree_model(models.trees)
        settings = bayes_settings | tree_settings
        tables = {"choices": models.choices, **bayes_tables, **tree_tables}
        self.table.replace(
            self._stacked(models.bayes.features, settings, models.choices, tables)
        )
        return self

    def load_chosen(self) -> SelectedModels:
        choices_df = self._rows("choices").select(
            "topic", "feature_set", "model", "cv_micro_mae"
        )
        return SelectedModels(choices_df, self.load_naive_bayes(), self.load_trees())

    def stop_words(self) -> DataFrame:
        """Return the `stop_words` each `topic` was trained with. Vocabularies exclude them."""
        return self._rows("stop_words").select("topic", "stop_words")

    def _stacked(
        self,
        features: FeatureConfig,
        settings: dict[str, Any],
        topics_df: DataFrame,
        tables: dict[str, DataFrame],
    ) -> DataFrame:
        """Union the tables and stop words, tagged by `kind`. Settings go in the schema metadata."""
        feature_params = {
            name: value for name, value in asdict(features).items() if name != "sketch"
        }
        stop_words = F.from_json(
            F.lit(json.dumps(feature_params.pop("stop_words"))), "array<string>"
        )
        stop_words_df = (
            topics_df.select(*self.key).distinct().withColumn("stop_words", stop_words)
        )
        dfs_by_kind = {**tables, "stop_words": stop_words_df}
        combined_df = union_all(
            df.withColumn("kind", F.lit(kind)) for kind, df in dfs_by_kind.items()
        )
        settings_json = json.dumps(
            {**settings, "features": feature_params}, sort_keys=True
        )
        return combined_df.withMetadata("topic", {"settings": settings_json})

    def _upsert(self, df: DataFrame, batch_id: int | None = None) -> ModelStore:
        metadata = df.schema["topic"].metadata
        if self.table.exists() and self._settings() != json.loads(metadata["settings"]):
            raise ValueError(
                f"the models at {self.table.path} were fitted with other settings"
            )
        self.table.upsert(df, batch_id)
        return self

    def _rows(self, kind: str) -> DataFrame:
        return self.table.read().filter(F.col("kind") == kind).drop("kind")

    def _settings(self) -> dict[str, Any]:
        return json.loads(self.table.schema()["topic"].metadata["settings"])


class CountStore(ModelStore):
    """Stores Naive Bayes models that a stream updates incrementally, per term.

    A new row changes every IDF value and parameter of its topic, but only the counts of its own
    terms. Only the counts are therefore stored, and everything else is derived on load.
    """

    key = ("topic", "block", "term")

    def update(
        self,
        counts_df: DataFrame,
        scale: SentimentScale,
        features: FeatureConfig,
        estimator: NaiveBayes,
        min_rows: int,
        batch_id: int | None = None,
    ) -> ModelStore:
        """Upsert updated `count_by_label` totals, skipping terms below `min_df`.

        Stored counts are not read. A topic gets a model once it has `min_rows` documents.
        """
        settings = {
            "scale": asdict(scale),
            "smoothing": estimator.smoothing,
            "min_rows": min_rows,
        }
        tables = {
            "counts": counts_df.filter(
                f"df >= {features.min_df} OR {IS_DOCUMENT_COUNT}"
            )
        }
        topics_df = counts_df.filter(IS_DOCUMENT_COUNT).withColumn(
            "block", F.lit("stop_words")
        )
        return self._upsert(
            self._stacked(features, settings, topics_df, tables), batch_id
        )


def _serialize_bayes_model(
    model: NaiveBayesModel,
) -> tuple[dict[str, Any], dict[str, DataFrame]]:
    _require_final_model(model)
    settings = {"scale": asdict(model.scale), "smoothing": model.smoothing}
    return settings, {"terms": model.with_parameters()}


def _serialize_tree_model(
    model: TreeModel,
) -> tuple[dict[str, Any], dict[str, DataFrame]]:
    _require_final_model(model)
    return {"max_depth": model.max_depth}, {
        "nodes": model.nodes,
        "vocabulary": model.vocabulary,
    }


def _require_final_model(model: NaiveBayesModel | TreeModel) -> None:
    if model.folds or model.by != ("topic",):
        raise ValueError(
            "only models fitted on whole topics, without folds, can be stored"
        )


def _features(settings: dict[str, Any]) -> FeatureConfig:
    return FeatureConfig(
        **{**settings["features"], "sets": tuple(settings["features"]["sets"])}
    )
