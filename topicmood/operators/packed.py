"""Passing training vectors to kernels without materialising a Spark row per vector.

An unsplit group is counted and vectorised in the task that fits it. The parts of a split group
are read repeatedly, so they are vectorised once and packed into binary columns.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from topicmood.kernels import packed as kernels
from topicmood.operators.features import row_columns, vocabulary_for_parts
from topicmood.operators.grouped import Kernel, apply_cogrouped, extend_schema
from topicmood.operators.parts import PART_COLUMNS, PartitionedGroups
from topicmood.operators.training import TrainingSet
from topicmood.runtime import checkpoint

_PACKED_SCHEMA = (
    "part_fold int, part int, n_features int, n_vectors bigint, n_entries bigint, "
    "vectors binary, documents binary"
)


def fit_whole_groups(data: TrainingSet, kernel: Kernel, output_ddl: str) -> DataFrame:
    """Apply `kernel` to the labelled vectors of each unsplit group, once per `feature_set`."""
    fit_kernel = partial(kernels.fit, kernel=kernel, has_folds=bool(data.folds))
    return data.on_whole_groups(
        fit_kernel, f"feature_set string, {output_ddl}", data.by
    )


def pack_split_groups(data: TrainingSet) -> DataFrame:
    """Pack split groups into one checkpointed `kernels.pack` row per `feature_set` and part."""
    split_groups = data.parts.split()
    key = [*data.by, "feature_set", *PART_COLUMNS]
    passthrough_columns = row_columns(split_groups.rows)
    pack_kernel = partial(
        kernels.pack, key=key, carried=passthrough_columns, has_folds=bool(data.folds)
    )
    terms = vocabulary_for_parts(split_groups, data.vocabulary).filter("part > 0")
    pack_feature_sets = partial(
        kernels.for_each_set, sets=data.features.set_blocks, kernel=pack_kernel
    )
    schema = extend_schema(
        split_groups.rows, data.by, f"feature_set string, {_PACKED_SCHEMA}"
    )
    return checkpoint(split_groups.apply(terms, pack_feature_sets, schema))


def predict_packed(
    parts: PartitionedGroups,
    packed: DataFrame,
    models: DataFrame,
    kernel: Kernel,
    output_ddl: str,
) -> DataFrame:
    """Apply `kernel` to each packed part's vectors and the models for which its fold is held out."""
    part_models = parts.copy_to_split_parts(models).filter("part_fold IN (0, fold)")
    schema = extend_schema(parts.rows, row_columns(parts.rows), output_ddl)
    key = [*parts.key, "feature_set"]
    predict_kernel = partial(kernels.on_documents, kernel=kernel)
    return apply_cogrouped(
        packed, part_models, key, predict_kernel, schema, parts.tasks
    )
