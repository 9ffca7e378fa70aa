"""Helpers for running the NumPy kernels in `topicmood.kernels` on grouped DataFrames via Arrow."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

# Maps one or two groups of rows to a table with the output columns, or None for an empty result.
Kernel = Callable[..., pa.Table | None]


def apply_grouped(
    rows: DataFrame,
    on: Sequence[str],
    kernel: Kernel,
    schema: StructType | str,
    tasks: int | None = None,
) -> DataFrame:
    """Apply `kernel` to the rows of each key. The caller must ensure that group sizes are bounded.

    Spark sizes tasks by input bytes. Set `tasks` when that underestimates the compute cost.
    """
    schema, typed_kernel = _with_output_schema(kernel, schema)
    return _group_by_key(rows, on, tasks).applyInArrow(
        lambda group: typed_kernel(group), schema
    )


def apply_cogrouped(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    kernel: Kernel,
    schema: StructType | str,
    tasks: int | None = None,
) -> DataFrame:
    """Like `apply_grouped`, but cogroup two DataFrames and pass both groups for each key."""
    schema, typed_kernel = _with_output_schema(kernel, schema)
    cogrouped = _group_by_key(left, on, tasks).cogroup(_group_by_key(right, on, tasks))
    return cogrouped.applyInArrow(
        lambda left_group, right_group: typed_kernel(left_group, right_group), schema
    )


def apply_per_batch(
    rows: DataFrame, kernel: Kernel, schema: StructType | str
) -> DataFrame:
    """Apply `kernel` to each Arrow batch, without a shuffle."""
    schema, typed_kernel = _with_output_schema(kernel, schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from typed_kernel(pa.table(batch)).to_batches()

    return rows.mapInArrow(map_batches, schema)


def apply_with_broadcast(
    rows: DataFrame, table: pa.Table, kernel: Kernel, schema: StructType | str
) -> DataFrame:
    """Like `apply_per_batch`, but also broadcast a `table` of bounded size to the kernel."""
    broadcast_table = rows.sparkSession.sparkContext.broadcast(table)
    return apply_per_batch(
        rows, lambda batch: kernel(batch, broadcast_table.value), schema
    )


def extend_schema(
    rows: DataFrame, columns: Sequence[str], extra_ddl: str = ""
) -> StructType:
    """Build a schema from the given `columns` of `rows`, followed by the fields in `extra_ddl`."""
    fields = [StructField(name, rows.schema[name].dataType) for name in columns]
    return StructType([*fields, *(StructType.fromDDL(extra_ddl) if extra_ddl else [])])


def freeze_gc() -> None:
    """Freeze existing objects once, so a worker's GC after each task skips imported modules."""
    if not gc.get_freeze_count():
        gc.freeze()


def _group_by_key(rows: DataFrame, on: Sequence[str], tasks: int | None) -> GroupedData:
    partitioned = rows.repartition(tasks, *on) if tasks else rows
    # toDF assigns new attribute IDs, which is required to cogroup DataFrames with shared lineage.
    return partitioned.toDF(*rows.columns).groupBy(*on)


def _with_output_schema(
    kernel: Kernel, schema: StructType | str
) -> tuple[StructType, Callable[..., pa.Table]]:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def typed_kernel(*groups: pa.Table) -> pa.Table:
        freeze_gc()
        result = kernel(*groups)
        return (
            arrow_schema.empty_table()
            if result is None
            else result.select(arrow_schema.names).cast(arrow_schema)
        )

    return schema, typed_kernel
