"""Shared streaming utilities: the file source, checkpointing and incremental count aggregation."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from topicmood.runtime import checkpoint, union_all
from topicmood.sources.store import StoredTable
from topicmood.sources.tables import SCHEMAS


def read_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder using the declared schema of input table `table_name`."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


class StreamingJob(ABC):
    """Base class for jobs that write their tables and streaming checkpoint to `output_dir`.

    A job restarted on the same folder resumes from its checkpoint. No job uses a watermark, so late
    rows are never dropped and deduplication state never expires.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or run every `trigger_interval`, e.g. '1 minute'."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.output_dir}/progress"
        )
        return writer.trigger(**trigger).start()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output as of its last completed micro-batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter: ...


class TableUpdateJob(StreamingJob):
    """Base class for jobs that merge each micro-batch into `self.table`, which is written last.

    Spark replays a batch if the query stopped before committing it. The table records the ID of
    the last batch written, which makes the merge idempotent.
    """

    table: StoredTable

    def read(self) -> DataFrame:
        return self.table.read()

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. New and updated rows are passed to `_merge`."""
        return stream_df

    @abstractmethod
    def _merge(self, batch_df: DataFrame, batch_id: int) -> None: ...

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self._changes(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._handle)
        )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Stateful operators must run exactly once per batch, even if the merge is then skipped.
        batch_df = checkpoint(batch_df)
        if not self.table.has_batch(batch_id):
            self._merge(batch_df, batch_id)

    def _table(self, name: str, *key: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.output_dir}/{name}", key)


def add_to_stored_totals(
    counts_df: DataFrame, table: StoredTable, group_cols: Sequence[str]
) -> DataFrame:
    """Return updated totals for the keys in `counts_df`, summing other columns by `group_cols`."""
    counts_df = checkpoint(counts_df)
    if table.exists():
        stored_df = table.read_matching(counts_df.select(table.key))
        counts_df = union_all([stored_df.select(counts_df.columns), counts_df])
    sum_exprs = [
        F.sum(name).alias(name) for name in counts_df.columns if name not in group_cols
    ]
    return counts_df.groupBy(*group_cols).agg(*sum_exprs)
