"""Model selection: pick each topic's best feature set and classifier by cross-validation error."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmood.operators.features import ANY_BLOCK, FEATURE_SETS, row_columns
from topicmood.operators.lookup import LookupTable
from topicmood.operators.messages import BLOCKS
from topicmood.operators.metrics import METRIC_TOLERANCE
from topicmood.operators.naive_bayes import NaiveBayes, NaiveBayesModel
from topicmood.operators.ordering import top_n_per_group
from topicmood.operators.parts import PART_COLUMNS
from topicmood.operators.training import Model, TrainingSet, to_deduplicated_parts
from topicmood.operators.trees import DecisionTree, TreeModel
from topicmood.runtime import run_concurrently, union_all


def select_best_setups(errors: DataFrame) -> DataFrame:
    """Return the `feature_set` and `model` with the lowest `micro_mae` for each topic.

    Ties go to the simpler setup. `baseline_mae` is the error of the topic's simplest setup.
    """
    topic_window = Window.partitionBy("topic")
    simplest_first = [
        F.array_position(F.lit([*FEATURE_SETS]), F.col("feature_set")),
        "model",
    ]
    setups = errors.withColumns(
        {
            "lowest": F.min("micro_mae").over(topic_window),
            "baseline_mae": F.first("micro_mae").over(
                topic_window.orderBy(*simplest_first)
            ),
        }
    )
    tied = setups.filter(F.col("micro_mae") <= F.col("lowest") + METRIC_TOLERANCE)
    best = top_n_per_group(tied, ["topic"], simplest_first, 1, "place")
    return best.select("topic", "feature_set", "model", "micro_mae", "baseline_mae")


@dataclass(frozen=True)
class SelectedModels:
    """One final model per topic. `choices` holds its `feature_set`, `model` and `cv_micro_mae`.

    A topic's vocabulary covers only the blocks in its feature set, so reading all blocks yields
    exactly that set's features. Topics that share a classifier can thus be fit and scored together.
    """

    choices: DataFrame
    bayes: NaiveBayesModel
    trees: TreeModel

    @classmethod
    def retrain(
        cls, data: TrainingSet, setups: DataFrame, bayes: NaiveBayes, tree: DecisionTree
    ) -> SelectedModels:
        """Refit each topic's `select_best_setups` row on all its documents, which need all blocks."""
        choices = setups.selectExpr(
            "topic", "feature_set", "model", "micro_mae AS cv_micro_mae"
        )
        choices = LookupTable(choices, ["topic"])
        # Only a split topic can be a hot key. Salting unsplit topics would shuffle them needlessly.
        salt_columns = data.documents.columns if data.parts.split_groups else ()
        documents = choices.join(data.documents, spread_by=salt_columns)
        sets_by_block = {
            b: [name for name, blocks in FEATURE_SETS.items() if b in blocks]
            for b in BLOCKS
        }
        masked_blocks = [
            F.when(F.col("feature_set").isin(sets_by_block[b]), F.col(b)).alias(b)
            for b in BLOCKS
        ]
        features = replace(data.features, sets=(ANY_BLOCK,))

        def fit(classifier: NaiveBayes | DecisionTree) -> Model:
            train_df = documents.filter(F.col("model") == classifier.name)
            train_df = train_df.select("topic", "label", *masked_blocks, *PART_COLUMNS)
            return classifier.fit(data.final_set(train_df, features))

        models = run_concurrently(
            setups.sparkSession, partial(fit, bayes), partial(fit, tree)
        )
        return cls(choices.table, *models)

    @classmethod
    def combined(cls, shards: Sequence[SelectedModels]) -> SelectedModels:
        """Merge `retrain` results that share the same setups but were fit on disjoint topics."""
        first = shards[0]
        terms = union_all(shard.bayes.terms for shard in shards)
        nodes = union_all(shard.trees.nodes for shard in shards)
        vocabulary = union_all(shard.trees.vocabulary for shard in shards)
        trees = replace(first.trees, nodes=nodes, vocabulary=vocabulary)
        return cls(first.choices, replace(first.bayes, terms=terms), trees)

    def classify_once(self, messages: DataFrame, id_column: str) -> DataFrame:
        """Return one row per id with its topic's setup and `prediction`, or nulls without a model.

        Each message is cleaned once and shuffled only to the classifier selected for its topic.
        """
        choices = LookupTable(
            self.choices.withColumnRenamed("feature_set", "chosen_set"), ["topic"]
        )
        joined = choices.join(messages, "left", spread_by=[id_column])
        parts = to_deduplicated_parts(self.bayes, joined, id_column)
        uses_tree = F.col("model").eqNullSafe(DecisionTree.name)
        bayes_predictions = self.bayes.predict(
            replace(parts, rows=parts.rows.filter(~uses_tree))
        )
        tree_predictions = self.trees.predict(
            replace(parts, rows=parts.rows.filter(uses_tree))
        )
        predictions = union_all([bayes_predictions, tree_predictions]).select(
            *row_columns(parts.rows), "prediction"
        )
        return predictions.withColumnRenamed("chosen_set", "feature_set")
