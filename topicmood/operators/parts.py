"""Split skewed topics into parts of bounded size and replicate each topic's model to its parts."""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from math import ceil

from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicmood.kernels.packed import on_terms, pack_terms
from topicmood.operators.grouped import (
    Kernel,
    apply_cogrouped,
    apply_grouped,
    extend_schema,
)
from topicmood.operators.lookup import LookupTable, row_bytes
from topicmood.runtime import checkpoint_with_metrics, estimate_num_tasks, union_all

# Approximate maximum number of rows that a task holds in memory at a time.
PART_ROWS = 2**15
# A large row counts as one extra row towards `PART_ROWS` per this many bytes.
ROW_BYTES = 2**11
# Maximum number of partial results that one task merges.
FAN_IN = 20

# `part` is 0 for an unsplit topic and starts at 1 for a split topic. Each part of a split topic
# belongs to one fold, `part_fold`, so it needs only that fold's model; otherwise `part_fold` is 0.
PART_COLUMNS = ("part_fold", "part")


@dataclass(frozen=True)
class PartitionedGroups:
    """Checkpointed rows, grouped by `by` and split into parts identified by `key`."""

    rows: DataFrame
    by: tuple[str, ...]
    # Just `by` if nothing is split: grouping by constant columns would cost a second shuffle.
    key: list[str]
    folds: int | None
    # Number of tasks to use when processing these rows.
    tasks: int
    # Number of parts per fold for each split group, or None if no group is split.
    split_groups: LookupTable | None
    # If set, the non-empty groups. Models of all other groups are filtered out before the shuffle.
    present_groups: LookupTable | None = None

    @classmethod
    def of(
        cls, rows: DataFrame, by: Sequence[str] = ("topic",), folds: int | None = None
    ) -> PartitionedGroups:
        """Split `rows` into parts, salting by row hash so that duplicates share a part.

        An `n_rows` column, if present, avoids having to count the rows of each group.
        """
        max_group_rows = F.max("n_rows") if "n_rows" in rows.columns else F.count("*")
        has_null_key = F.expr(" OR ".join(f"{name} IS NULL" for name in by))
        rows, metrics = checkpoint_with_metrics(
            rows,
            n_rows=F.count("*"),
            largest=max_group_rows + F.sum(_load(rows) - 1),
            n_strays=F.sum(F.when(has_null_key, _load(rows))),
        )
        rows = rows.drop("n_rows")
        split_groups = None
        if metrics["largest"] > PART_ROWS:
            split_groups = _find_large_groups(rows.filter(~has_null_key), by, folds)
        tasks = estimate_num_tasks(rows.sparkSession, metrics["n_rows"])
        if not split_groups and metrics["n_strays"] <= PART_ROWS:
            return cls(_as_single_part(rows), tuple(by), list(by), folds, tasks, None)

        # Rows with a null key have no model, but there may be too many of them for one part.
        with_part_counts = rows
        n_parts = F.when(has_null_key, metrics["n_strays"] // PART_ROWS + 1)
        if split_groups:
            with_part_counts = split_groups.join(rows, "left", spread_by=rows.columns)
            n_parts = n_parts.otherwise(F.col("n_parts"))
        part = F.pmod(F.xxhash64(*rows.columns), n_parts).cast("int") + 1
        fold = F.when(n_parts.isNotNull(), F.col("fold") if folds else 0)
        salted = with_part_counts.withColumns(
            {"part_fold": F.zeroifnull(fold), "part": F.zeroifnull(part)}
        )
        key = [*by, *PART_COLUMNS]
        return cls(salted.drop("n_parts"), tuple(by), key, folds, tasks, split_groups)

    def whole(self) -> PartitionedGroups:
        """Return only the unsplit groups."""
        return replace(self, rows=self.rows.filter("part = 0"), split_groups=None)

    def split(self) -> PartitionedGroups:
        """Return only the split groups."""
        return replace(self, rows=self.rows.filter("part > 0"))

    @contextmanager
    def shuffled_once(self) -> Iterator[list[PartitionedGroups]]:
        """Yield the unsplit groups and any split groups, each persisted and partitioned by `key`.

        Within the `with` block, grouping or joining them by that key does not shuffle their rows.
        They are kept separate so that Spark knows the unsplit groups are partitioned by `by` alone.
        """
        with _persisted_on_disk(
            self.whole().rows.drop(*PART_COLUMNS), self.by, self.tasks
        ) as rows:
            unsplit = replace(
                self.whole(), rows=_as_single_part(rows), key=list(self.by)
            )
            if "part" not in self.key:
                yield [unsplit]
                return
            with _persisted_on_disk(self.split().rows, self.key, self.tasks) as rows:
                yield [unsplit, replace(self, rows=rows).split()]

    def with_present_groups(self) -> PartitionedGroups:
        """Record which groups have rows, for inputs such as a micro-batch that need few models."""
        groups = self.rows.select(*self.by).distinct()
        return replace(self, present_groups=LookupTable(groups, self.by))

    def distinct(self) -> PartitionedGroups:
        """Deduplicate rows, reusing the shuffle that is already needed to co-locate each part."""
        return replace(
            self, rows=self.rows.repartition(self.tasks, *self.key).distinct()
        )

    def copy_to_parts(self, table: DataFrame) -> DataFrame:
        """Replicate each group's rows of `table`, a model of bounded size, to each of its parts."""
        if self.present_groups:
            table = self.present_groups.join(table, "left_semi")
        if self.split_groups is None:
            return _as_single_part(table)
        unsplit = self.split_groups.join(table, "left_anti")
        return union_all([_as_single_part(unsplit), self.copy_to_split_parts(table)])

    def copy_terms(self, terms: DataFrame, folds: int | None = None) -> DataFrame:
        """Like `copy_to_parts`, for a table with a bounded number of terms per group and `block`.

        Larger groups have both more terms and more parts, so a split group's terms are packed once
        and each part receives one row per block. See `pack_terms` for `folds`.
        """
        if self.split_groups is None:
            return self.copy_to_parts(terms)
        if self.present_groups:
            terms = self.present_groups.join(terms, "left_semi")
        unsplit, split = (
            self.split_groups.join(terms, how) for how in ("left_anti", "left_semi")
        )
        pack = partial(pack_terms, key=self.by, folds=folds if self.folds else None)
        schema = extend_schema(terms, self.by, "for_fold int, packed binary")
        packed = apply_grouped(split, [*self.by, "block"], pack, schema)
        copies = self.copy_to_split_parts(packed).filter("for_fold IN (0, part_fold)")
        return union_all([_as_single_part(unsplit), copies.drop("for_fold")])

    def copy_to_split_parts(self, table: DataFrame) -> DataFrame:
        """Like `copy_to_parts`, for the split groups only."""
        part_folds = F.expr(f"sequence(1, {self.folds})" if self.folds else "array(0)")
        with_part_counts = self.split_groups.join(table)
        if self.split_groups.measures["most_parts"] > 1:
            # A hot group's rows may be replicated thousands of times, so spread them over all tasks.
            with_part_counts = with_part_counts.repartition(self.tasks)
        copies = with_part_counts.withColumn("part_fold", F.explode(part_folds))
        return copies.withColumn("part", F.expr("explode(sequence(1, n_parts))")).drop(
            "n_parts"
        )

    def apply(self, copies: DataFrame, kernel: Kernel, schema: StructType) -> DataFrame:
        """Apply `kernel` to each part, cogrouped with `copies` from `copy_to_parts` or `copy_terms`."""
        if "packed" in copies.columns:
            kernel = partial(on_terms, kernel=kernel)
        return apply_cogrouped(self.rows, copies, self.key, kernel, schema, self.tasks)

    def merge(
        self, partials: DataFrame, on: Sequence[str], combine: Kernel
    ) -> DataFrame:
        """Tree-aggregate the split groups' per-part results until each key has at most `FAN_IN`.

        `combine` takes a batch of rows and the names of their `key` columns, and returns one row.
        """
        folds = self.folds or 1
        max_parts = self.split_groups.measures["most_parts"]
        part_index = F.expr(f"part_fold % {folds} * {max_parts} + part - 1")
        indexed = partials.withColumn("part", part_index).drop("part_fold")
        return merge_in_stages(indexed, on, combine, max_parts * folds, self.tasks)


def merge_in_stages(
    partials: DataFrame,
    on: Sequence[str],
    combine: Kernel,
    n_parts: int,
    tasks: int | None = None,
) -> DataFrame:
    """Like `PartitionedGroups.merge`, for partial results whose `part` is in `range(n_parts)`."""
    key = [*on, "part"]
    while n_parts > FAN_IN:
        bucketed = partials.withColumn("part", F.expr(f"int(part div {FAN_IN})"))
        schema = extend_schema(bucketed, bucketed.columns)
        partials = apply_grouped(
            bucketed, key, partial(combine, key=key), schema, tasks
        )
        n_parts = ceil(n_parts / FAN_IN)
    return partials.drop("part")


def tree_sum_by_key(partials: RDD, n_parts: int, tasks: int) -> RDD:
    """Sum `((key, part), value)` pairs by key, where `part` is in `range(n_parts)`.

    No task sums more than `FAN_IN` values for one key.
    """
    fan_in = FAN_IN
    while n_parts > fan_in:
        n_parts = ceil(n_parts / fan_in)
        bucketed = partials.map(
            lambda pair: ((pair[0][0], pair[0][1] // fan_in), pair[1])
        )
        partials = bucketed.reduceByKey(operator.add, tasks * n_parts)
    return partials.map(lambda pair: (pair[0][0], pair[1])).reduceByKey(
        operator.add, tasks
    )


@contextmanager
def held_in_place(
    rows: DataFrame, key: Sequence[str], tasks: int
) -> Iterator[DataFrame]:
    """Cache `rows` partitioned and sorted by `key`, so repeated passes shuffle only the models."""
    cached = rows.repartition(tasks, *key).sortWithinPartitions(*key).persist()
    try:
        # The planner only knows a cache's partitioning once it is materialized.
        cached.count()
        yield cached
    finally:
        cached.unpersist()


@contextmanager
def _persisted_on_disk(
    rows: DataFrame, key: Sequence[str], tasks: int
) -> Iterator[DataFrame]:
    """Like `held_in_place`, but disk-only, so that input-sized data does not occupy memory."""
    cached = (
        rows.repartition(tasks, *key)
        .sortWithinPartitions(*key)
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def _find_large_groups(
    rows: DataFrame, by: Sequence[str], folds: int | None
) -> LookupTable | None:
    sizes = (
        rows.groupBy(*by)
        .agg(F.sum(_load(rows)).alias("load"))
        .filter(f"load > {PART_ROWS}")
    )
    n_parts = f"int(ceil(load / {PART_ROWS * (folds or 1)})) AS n_parts"
    large_groups = LookupTable(
        sizes.selectExpr(*by, n_parts), by, most_parts=F.max("n_parts")
    )
    return large_groups if large_groups.n_rows else None


def _load(rows: DataFrame) -> Column:
    return 1 + F.floor(row_bytes(rows.schema) / ROW_BYTES)


def _as_single_part(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.lit(0) for name in PART_COLUMNS})
