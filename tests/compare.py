"""Helpers for comparing query results, ignoring row order and floating-point error."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame, SparkSession

from topicmood.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(
                str(Path(data_dir) / f"{name}.parquet")
            ).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def run_sql_as_dicts(sql: str, data_dir: str) -> list[dict[str, Any]]:
    columns, rows = run_sql(sql, data_dir)
    return [dict(zip(columns, row)) for row in rows]


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that `result` matches the output of a DuckDB query.

    Returns the row count so that callers can rule out a trivial match on empty results.
    """
    columns, expected = run_sql(sql, data_dir)
    assert result.columns == columns
    assert_same_rows(result, expected)
    return len(expected)


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    mismatches = [pair for pair in zip(actual, expected) if not _is_close(*pair)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first {mismatches[0][0]} from {mismatches[0][1]}"


def get_shuffle_metrics(
    result: DataFrame, unit: str = "Records"
) -> Iterator[tuple[list[str], int]]:
    """Yield the column names and the 'Records' or 'Bytes' written for each shuffle.

    `result` must already have been collected with AQE disabled.
    """
    stack = [result._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += map(node.children().apply, range(node.children().size()))
        if node.nodeName() == "Exchange":
            size = node.metrics().apply(f"shuffle{unit}Written").value()
            yield list(node.schema().fieldNames()), size


def measure_data_movement(
    spark: SparkSession, action: Callable[[], object]
) -> dict[str, int]:
    """Run `action` and return the `rows` shuffled and `bytes` shuffled or written by its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Spark evicts skipped stages from the status store first. They move no data, so ignore them.
    retained_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = [*map(store.lastStageAttempt, retained_ids)]
    return {
        "rows": sum(stage.shuffleWriteRecords() for stage in stages),
        "bytes": sum(
            stage.shuffleWriteBytes() + stage.outputBytes() for stage in stages
        ),
    }


def _sort_rows(rows: DataFrame | list) -> list[tuple]:
    """Sort rows by their non-float values, which always include the row key."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=lambda row: repr(_mask_floats(row)))


def _mask_floats(value: Any) -> Any:
    if isinstance(value, (list, tuple)):
        return [_mask_floats(element) for element in value]
    return None if isinstance(value, float) else value


def _is_close(one: Any, other: Any) -> bool:
    if isinstance(one, (list, tuple)) and isinstance(other, (list, tuple)):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return type(one) is type(other) and one == other
