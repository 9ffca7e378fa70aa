"""Random forests (Breiman, 2001), trained for all topics, feature sets and folds at once.

A forest's trees use the same groups as single trees and share their passes over the data. The
number of Spark jobs therefore depends only on depth, not on the number of topics, folds or trees.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmood.kernels.trees import TreeSpec
from topicmood.operators.label_counts import sql_array
from topicmood.operators.training import TrainingSet
from topicmood.operators.trees import TreeEnsemble, TreeModel
from topicmood.scales import SentimentScale


@dataclass(frozen=True)
class RandomForest:
    """Random forest estimator that predicts by majority vote. Ties go to the lowest label.

    With `bootstrap`, each tree samples N of its N training rows with replacement. With
    `samples_features`, each node considers a new random subset of ceil(sqrt(V)) of the V features.
    Sampling depends only on `seed` and row content, so results are reproducible and independent of
    storage order. The remaining parameters are the same as for `DecisionTree`.
    """

    n_trees: int = 20
    max_depth: int = 5
    max_bins: int | None = None
    bootstrap: bool = True
    samples_features: bool = True
    seed: int = 0
    name = "forest"

    def __post_init__(self) -> None:
        self._grove()

    def fit(self, data: TrainingSet) -> TreeModel:
        """Fit one forest per group, feature set and fold. It is scored and stored like a tree."""
        return self._grove().fit(data)

    def held_out(self, data: TrainingSet) -> DataFrame:
        """Return held-out predictions with `votes`, the number of trees predicting each label."""
        return self._with_votes(self._grove().held_out(data), data)

    def held_out_beside_tree(self, data: TrainingSet) -> DataFrame:
        """Like `held_out`, adding `tree_prediction` from an extra tree fit without sampling."""
        predictions = self._grove(TreeSpec(self.max_bins)).held_out(data)
        tree_prediction = F.element_at("member_predictions", -1)
        return self._with_votes(
            predictions.withColumn("tree_prediction", tree_prediction), data
        )

    def _grove(self, *extra_specs: TreeSpec) -> TreeEnsemble:
        spec = TreeSpec(self.max_bins, self.bootstrap, self.samples_features)
        return TreeEnsemble(
            (spec,) * self.n_trees + extra_specs, self.max_depth, self.seed
        )

    def _with_votes(self, predictions: DataFrame, data: TrainingSet) -> DataFrame:
        predictions_expr = f"slice(member_predictions, 1, {self.n_trees})"
        with_votes = predictions.withColumn(
            "votes", count_votes(data.scale, predictions_expr)
        )
        majority_label = F.expr("int(array_position(votes, array_max(votes))) - 1")
        with_prediction = with_votes.withColumn("prediction", majority_label)
        return with_prediction.drop("node_id", "path_predictions", "member_predictions")


def count_votes(
    scale: SentimentScale, predictions_expr: str = "member_predictions"
) -> Column:
    """Count the votes per label in the SQL array `predictions_expr`. Null if the array is null."""
    other_label_counts = (
        f"array_size(array_remove({predictions_expr}, {label}))"
        for label in range(scale.size)
    )
    votes = sql_array(
        [f"array_size({predictions_expr}) - {n}" for n in other_label_counts]
    )
    return F.when(F.expr(predictions_expr).isNotNull(), votes)
