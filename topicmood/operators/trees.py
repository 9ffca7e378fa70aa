"""Decision trees with Gini splits, trained for all topics, feature sets and folds at once.

A topic that fits in one partition is trained locally. Larger topics are trained one level per pass:
each partition counts labels by node, feature and weight, the counts are shuffled and aggregated by
feature bucket, and the best splits are sent back to the partitions. Both strategies produce the
same trees, except that bootstrapped trees draw different samples.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmood.kernels import trees as kernels
from topicmood.kernels.splits import NO_FEATURE
from topicmood.kernels.trees import TreeSpec, Settings
from topicmood.operators.features import (
    FeatureConfig,
    feature_names,
    row_columns,
    vectorize,
)
from topicmood.operators.grouped import apply_cogrouped, apply_grouped, extend_schema
from topicmood.operators.packed import (
    fit_whole_groups,
    pack_split_groups,
    predict_packed,
)
from topicmood.operators.parts import PART_COLUMNS, PartitionedGroups, held_in_place
from topicmood.operators.training import TrainingSet
from topicmood.runtime import checkpoint, run_concurrently, stash, union_all

# Node ids double with each level and must fit in a 32-bit integer.
MAX_DEPTH = 30

_NODE_SCHEMA = (
    "fold int, member int, node_id int, n_rows bigint, prediction int, "
    "feature int, threshold double, gain double"
)
_ROUTED_SCHEMA = (
    "feature_set string, node_id int, prediction int, "
    "path_predictions array<int>, member_predictions array<int>"
)
_PIECE_SCHEMA = "n_features int, bucket int, lines binary, twins binary"


@dataclass(frozen=True)
class DecisionTree:
    """Decision tree estimator. Ties are broken by the lowest feature index, threshold and label.

    Candidate thresholds are the midpoints between a feature's adjacent training weights. By default
    the lowest 31 are used, since word counts are mostly small. With `max_bins`, they split the
    training rows into that many bins of nearly equal size, as in MLlib, but using exact counts
    rather than a sample.
    """

    max_depth: int = 5
    max_bins: int | None = None
    name = "tree"

    def __post_init__(self) -> None:
        self._grove()

    def fit(self, data: TrainingSet) -> TreeModel:
        """Fit one tree per group, feature set and fold. Without folds, `fold` is 0."""
        return self._grove().fit(data)

    def held_out(self, data: TrainingSet) -> DataFrame:
        return self._grove().held_out(data)

    def _grove(self) -> TreeEnsemble:
        return TreeEnsemble((TreeSpec(self.max_bins),), self.max_depth)


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees trained in the same passes. A tree's `member` is its zero-based index in `recipes`."""

    recipes: tuple[TreeSpec, ...]
    max_depth: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"max_depth must be from 0 to {MAX_DEPTH}, not {self.max_depth}"
            )
        if not self.recipes:
            raise ValueError("there must be at least one tree")
        if any(
            spec.max_bins is not None and spec.max_bins < 2 for spec in self.recipes
        ):
            raise ValueError("max_bins must be at least 2")

    def fit(self, data: TrainingSet) -> TreeModel:
        settings = self._settings(data)
        nodes = fit_whole_groups(
            data, partial(kernels.grow, settings=settings), _NODE_SCHEMA
        )
        jobs = [partial(checkpoint, nodes)]
        if data.parts.split_groups:
            jobs.append(
                lambda: _grow_by_level(pack_split_groups(data), data.parts, settings)
            )
        return self._model(union_all(run_concurrently(nodes.sparkSession, *jobs)), data)

    def held_out(self, data: TrainingSet) -> DataFrame:
        """Return out-of-fold predictions.

        For a topic that fits in one partition, term counting, vectorisation, training and
        prediction run in a single step.
        """
        settings = self._settings(data)
        predictions = data.on_whole_groups(
            partial(kernels.cross_validate, settings=settings), _ROUTED_SCHEMA
        )
        if not data.parts.split_groups:
            return predictions

        packed = pack_split_groups(data.split)
        nodes = _grow_by_level(packed, data.parts, settings)
        predict_fn = partial(
            kernels.route, by_fold=bool(data.folds), max_depth=self.max_depth
        )
        return union_all(
            [
                predictions,
                predict_packed(data.parts, packed, nodes, predict_fn, _ROUTED_SCHEMA),
            ]
        )

    def _settings(self, data: TrainingSet) -> Settings:
        key = [*data.by, "feature_set"]
        folds = data.model_folds
        return Settings(
            key, folds, data.scale.size, self.max_depth, self.recipes, self.seed
        )

    def _model(self, nodes: DataFrame, data: TrainingSet) -> TreeModel:
        return TreeModel(
            nodes, data.vocabulary, data.features, self.max_depth, data.by, data.folds
        )


@dataclass(frozen=True)
class TreeModel:
    """Fitted trees for multiple groups. Node 1 is the root; node i has children 2i and 2i + 1."""

    nodes: DataFrame
    vocabulary: DataFrame
    features: FeatureConfig
    max_depth: int
    by: tuple[str, ...] = ("topic",)
    folds: int | None = None

    def predict(
        self, documents: PartitionedGroups, vectors: DataFrame | None = None
    ) -> DataFrame:
        """Predict each document with its group's trees. Results are null for groups without trees.

        Adds the per-tree `member_predictions` and their majority vote as `prediction`, with ties
        going to the lowest label. For the first tree, also adds the leaf's `node_id` and
        `path_predictions`: its predictions if truncated at depth 0, 1 and so on. Pass `vectors` to
        reuse precomputed feature vectors.
        """
        if vectors is None:
            vectors = vectorize(documents, self.vocabulary, self.features)
        nodes = self.nodes.select(
            extend_schema(self.nodes, [*self.by, "feature_set"], _NODE_SCHEMA).names
        )
        return apply_cogrouped(
            vectors,
            documents.copy_to_parts(nodes),
            [*documents.key, "feature_set"],
            partial(kernels.route, by_fold=bool(self.folds), max_depth=self.max_depth),
            extend_schema(documents.rows, row_columns(documents.rows), _ROUTED_SCHEMA),
            documents.tasks,
        )

    def describe(self) -> DataFrame:
        """Return the nodes with the `block` and `term` they split on. Leaves have null splits."""
        join_key = [*self.by, "feature_set", "feature"]
        named_nodes = self.nodes.join(
            feature_names(self.vocabulary, self.features, self.by), join_key, "left"
        )
        is_split = F.col("feature") != NO_FEATURE
        split_columns = {
            name: F.when(is_split, F.col(name)) for name in ("threshold", "gain")
        }
        return named_nodes.withColumns(split_columns).drop("feature")


def _grow_by_level(
    packed: DataFrame, parts: PartitionedGroups, settings: Settings
) -> DataFrame:
    key = list(settings.key)
    vectors = packed.drop("documents")
    partition_key = [*key, *PART_COLUMNS]
    group_key = [*key, "n_features"]
    bucket_key = [*group_key, "bucket"]
    node_schema = extend_schema(vectors, key, _NODE_SCHEMA)
    counts_schema = extend_schema(vectors, key, _PIECE_SCHEMA)
    count_fn = partial(kernels.count_labels, settings=settings)
    apply_by_bucket = partial(
        apply_grouped, on=bucket_key, schema=counts_schema, tasks=parts.tasks
    )

    levels = [vectors.sparkSession.createDataFrame([], node_schema).limit(0)]
    root_counts = None
    with held_in_place(vectors, partition_key, parts.tasks) as cached:
        draws = (
            [_allocate_bootstrap_draws(cached, settings)]
            if any(spec.bootstrap for spec in settings.recipes)
            else []
        )
        for depth in range(max(settings.max_depth, 1)):
            tree_state = union_all(
                [parts.copy_to_split_parts(union_all(levels)), *draws]
            )
            counts = apply_cogrouped(
                cached,
                tree_state,
                partition_key,
                count_fn,
                extend_schema(vectors, partition_key, _PIECE_SCHEMA),
            )
            counts = parts.merge(counts, bucket_key, kernels.add_pieces)
            if depth == 0:
                sum_by_tree = partial(
                    kernels.add_by_tree, key=bucket_key, settings=settings
                )
                counts = root_counts = checkpoint(
                    apply_by_bucket(counts, kernel=sum_by_tree)
                )
            else:
                counts = union_all([counts, root_counts])

            level_kwargs = {"settings": settings, "at_root": depth == 0}
            candidates = apply_by_bucket(
                counts, kernel=partial(kernels.shortlist, **level_kwargs)
            )
            nodes = apply_grouped(
                candidates,
                group_key,
                partial(kernels.choose_splits, **level_kwargs),
                node_schema,
            )
            levels.append(stash(nodes))
            if levels[-1].filter(F.col("feature") != NO_FEATURE).isEmpty():
                break
    return union_all(levels)


def _allocate_bootstrap_draws(vectors: DataFrame, settings: Settings) -> DataFrame:
    """Return each tree's bootstrap sample size per partition and `fold` that it helps train."""
    partition_key = [*settings.key, *PART_COLUMNS]
    folds = F.explode(F.lit([*settings.folds])).alias("fold")
    sizes = vectors.select(*partition_key, F.col("n_vectors").alias("count"), folds)
    sizes = sizes.filter("fold = 0 OR fold != part_fold")
    allocate_fn = partial(kernels.share_draws, settings=settings)
    schema = extend_schema(vectors, partition_key, "fold int, n_draws array<int>")
    return stash(apply_grouped(sizes, [*settings.key, "fold"], allocate_fn, schema))
