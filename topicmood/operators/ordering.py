"""Row numbers and running sums within groups that may be too large for one task.

A regular window function sorts each group in a single task. Here each group is split into runs of
consecutive rows, and each run is processed independently, then offset by the totals of the
preceding runs. The `by` columns must be non-null, and the sort order must have no ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from topicmood.runtime import checkpoint, checkpoint_with_metrics

# Tables with at most this many rows use a regular window function.
WINDOW_ROWS = 2**18
# The number of consecutive ids per run. Ids are unique, so this also caps the rows per run.
RUN_IDS = 2**16


def with_sort_id(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Sort globally and add an id that increases with `order`, with gaps between partitions.

    The id depends on sampled range bounds, so checkpoint the result before reusing it.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.withColumn(name, F.monotonically_increasing_id())


def running_sums(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], **values: Column
) -> DataFrame:
    """Add the cumulative sum of each named value within its group, including the current row."""
    if not by:
        single_group = rows.withColumn("_group", F.lit(0))
        return running_sums(single_group, ["_group"], order, **values).drop("_group")
    rows, metrics = checkpoint_with_metrics(rows, n_rows=F.count("*"))
    if metrics["n_rows"] <= WINDOW_ROWS:
        return rows.withColumns(_sums(values, _cumulative_window(by, order)))

    runs = with_sort_id(rows, [*by, *order], "_sequence").withColumn(
        "_run", _run_id("_sequence")
    )
    runs = checkpoint(runs)
    run_key = [*by, "_run"]
    partial_sums = runs.withColumns(
        _sums(values, _cumulative_window(run_key, ["_sequence"]))
    )
    return partial_sums.join(_run_offsets(runs, by, values), run_key).select(
        *rows.columns,
        *[(F.col(name) + F.col(f"_before_{name}")).alias(name) for name in values],
    )


def number_rows(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by arbitrary columns."""
    return running_sums(rows, by, order, **{name: F.lit(1)})


def number_by_id(
    rows: DataFrame, by: Sequence[str], id_column: str, name: str
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by a unique integer id.

    Each row's run is derived from its id, so unlike `number_rows` this does not checkpoint the
    input. It scans the keys once to compute the run sizes, and shuffles the full rows once.
    """
    runs = rows.withColumn("_span", _run_id(id_column))
    run_key = [*by, "_span"]
    run_sizes = runs.groupBy(run_key).agg(F.count("*").alias("_size"))
    offsets = running_sums(run_sizes, by, ["_span"], _end=F.col("_size")).select(
        *run_key, (F.col("_end") - F.col("_size")).alias("_start")
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(run_key).orderBy(id_column)
    )
    numbered = runs.withColumn(name, local_row_number).join(
        offsets.hint("merge"), run_key
    )
    return numbered.select(*rows.columns, (F.col("_start") + F.col(name)).alias(name))


def top_n_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the top `limit` rows per group, ranked. Spark pushes small limits below the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn(name, row_number).filter(F.col(name) <= limit)


def _run_id(id_column: str) -> Column:
    return F.expr(f"`{id_column}` div {RUN_IDS}")


def _cumulative_window(
    by: Sequence[Column | str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _sums(values: dict[str, Column], window: WindowSpec) -> dict[str, Column]:
    return {name: F.sum(value).over(window) for name, value in values.items()}


def _run_offsets(
    runs: DataFrame, by: Sequence[str], values: dict[str, Column]
) -> DataFrame:
    totals = runs.groupBy(*by, "_run").agg(
        *[F.sum(v).alias(name) for name, v in values.items()]
    )
    preceding_runs = _cumulative_window(by, ["_run"]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = [
        F.zeroifnull(F.sum(name).over(preceding_runs)).alias(f"_before_{name}")
        for name in values
    ]
    return totals.select(*by, "_run", *offsets)
