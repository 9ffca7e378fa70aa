"""Helpers for applying Arrow kernels to DataFrames, per batch slice or per streamed shard."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicmood.kernels.arrays import find_runs
from topicmood.llm.words import SLICE_BYTES, slice_batches
from topicmood.operators.grouped import freeze_gc

# A columnar batch: arrays or lists keyed by column name.
Columns = Mapping[str, Any]
Batches = Iterator[pa.RecordBatch]

TEXT_KEY = ["text_id", "version"]


def map_batches(
    df: DataFrame,
    kernel: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `kernel` to each partition's batch iterator and cast its output to `schema`."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def apply_and_cast(batches: Batches) -> Batches:
        freeze_gc()
        for cols in kernel(batches):
            yield pa.record_batch(
                {name: cols[name] for name in arrow_schema.names}
            ).cast(arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply_and_cast, schema)


def map_texts(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `kernel` to batch slices holding about `max_bytes` of `text`, without a shuffle."""
    return map_batches(
        df, lambda batches: map(kernel, slice_batches(batches, max_bytes)), schema
    )


def map_rows(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Columns], schema: StructType | str
) -> DataFrame:
    """Apply `kernel` to one row at a time. Intended for rows that hold a large block of data."""

    def apply_per_row(batches: Batches) -> Iterator[Columns]:
        return (
            kernel(batch.slice(i, 1)) for batch in batches for i in range(len(batch))
        )

    return map_batches(df, apply_per_row, schema)


def map_shards(
    df: DataFrame,
    tasks: int,
    kernel: Callable[[int, Batches], Iterable[Columns]],
    schema: StructType | str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Repartition by the integer `shard` column and call `kernel` with each shard's ID and batches.

    Rows are sorted by `order` and streamed, so an aggregating kernel needn't hold them all in memory.
    """

    def apply_per_shard(batches: Batches) -> Iterator[Columns]:
        for shard, shard_batches in split_by_shard(batches):
            yield from kernel(shard, shard_batches)

    partitioned = df.repartition(tasks, "shard").sortWithinPartitions("shard", *order)
    return map_batches(partitioned, apply_per_shard, schema)


def split_by_shard(batches: Batches) -> Iterator[tuple[int, Batches]]:
    """Split a stream that is sorted by `shard` into one stream per shard."""
    slices = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(
            [*find_runs(batch["shard"].to_numpy())[0], len(batch)]
        )
    )
    return groupby(slices, lambda batch_slice: batch_slice["shard"][0].as_py())


def broadcast_model[Model](spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a dataclass of bounded size, and return a function that loads it in a task.

    Only the fields are broadcast; the class is serialized with the task closure.
    """
    model_cls, fields = type(model), spark.sparkContext.broadcast(vars(model))
    return lambda: model_cls(**fields.value)


def with_text_key(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `text` and `extra_cols`, plus the `TEXT_KEY` used to join results back to each row.

    Unlike `doc_id` alone, this key is never null and distinguishes different texts with the same ID.
    """
    text_id = "coalesce(bigint(doc_id), xxhash64(text)) AS text_id"
    return documents.selectExpr(text_id, "hash(text) AS version", "text", *extra_cols)


def columns_of(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(batch.column_names, batch.columns))


def compute_shard_count(spark: SparkSession, total_size: int, shard_size: int) -> int:
    """Return the shard count that keeps shards near `shard_size`, with at least one per core."""
    return max(spark.sparkContext.defaultParallelism, -(-total_size // shard_size))
