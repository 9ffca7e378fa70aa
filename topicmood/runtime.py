"""Shared storage and fault-tolerant reuse of intermediate results."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

# Approximate bounds on the number of messages one task should clean, count or classify.
MIN_TASK_ROWS = 2**14
MAX_TASK_ROWS = 2**19
# Target number of tasks per core, given enough data.
TASKS_PER_CORE = 4

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# By default, Parquet only checks the page size after 100 rows, regardless of how large they are.
_WIDE_ROW_OPTIONS = {"parquet.page.size.row.check.min": "1"}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="topicmood-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stash(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a Parquet table in the shared directory.

    Compared with `checkpoint`, the output is smaller and supports column pruning. A checkpoint also
    inherits the planner's size estimate, which each join in a loop multiplies until computing it
    takes longer than the job itself. A Parquet table has a known size.
    """
    return ScratchSpace(rows.sparkSession).stash(rows)


class ScratchSpace:
    """Manage a job's temporary tables, deleting them on exit from a `with` block.

    Each table is written to a new directory owned by this instance. No other paths are deleted.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[DataFrame | str, str] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def stash(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize `rows` as a Parquet table and clean up the shuffle files used to build it."""
        path = make_scratch_path(self._spark, "stash")
        with _override_conf(self._spark, _SHUFFLE_CLEANUP_CONF, "true"):
            rows.write.options(**_WIDE_ROW_OPTIONS).parquet(
                path, partitionBy=partition_by
            )
        materialized_df = self._spark.read.schema(rows.schema).parquet(path)
        self._folders[materialized_df] = path
        return materialized_df

    def folder(self, name: str) -> str:
        """Return a new scratch path for files that tasks write directly."""
        path = make_scratch_path(self._spark, name)
        self._folders[path] = path
        return path

    def release(self, *resources: DataFrame | str) -> None:
        """Delete tables or paths returned by `stash` or `folder`. They must not be read again."""
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        for resource in resources:
            path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
                self._folders.pop(resource)
            )
            path.getFileSystem(hadoop_conf).delete(path, True)


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(name, previous_value)


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Checkpoint `rows` and compute aggregate metrics in the same pass. Null metrics become 0."""
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    observed_df = rows.observe("measures", *aggregates)
    checkpointed_df = checkpoint(observed_df)
    # Read the metrics from the query plan. An `Observation` would block on a listener event that
    # may be dropped, and in Spark 4.1 it makes the session unserializable, breaking MLlib models.
    observed_metrics = (
        observed_df._jdf.queryExecution().observedMetrics().get("measures")
    )
    if observed_metrics.isDefined():
        values = json.loads(observed_metrics.get().json())
    else:
        values = checkpointed_df.agg(*aggregates).first().asDict()
    return checkpointed_df, {name: values[name] or 0 for name in metrics}


def estimate_num_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks to use for expensive processing of `n_rows` messages.

    Target a few tasks per core to smooth out skew, or more if tasks would otherwise be too large.
    """
    n_cores = spark.sparkContext.defaultParallelism
    tasks_per_core = min(max(n_rows // (n_cores * MIN_TASK_ROWS), 1), TASKS_PER_CORE)
    return max(n_cores * tasks_per_core, n_rows // MAX_TASK_ROWS)


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    A scan with more partitions than cores already has enough parallelism and is not shuffled.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows if rows.rdd.getNumPartitions() > n_cores else rows.repartition(n_cores)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any]
) -> tuple[Any, ...]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as thread_pool:
        futures = [
            thread_pool.submit(inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return tuple(future.result() for future in futures)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
