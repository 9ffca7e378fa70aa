"""Ingest raw message files into tables and track the status of every record."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmood.operators.ordering import with_sort_id
from topicmood.runtime import checkpoint, run_concurrently, union_all
from topicmood.sources.delimited import (
    EMPTY,
    FILTERED,
    HEADER,
    LAYOUTS,
    LOADED,
    REJECTED,
    FileLayout,
    parse_numbered_records,
    parse_records,
    renumber_records,
)
from topicmood.sources.records import read_records
from topicmood.sources.store import StoredTable
from topicmood.sources.tables import read_table


class IngestedFiles:
    """A table of parsed records from files of one layout, partitioned by ingestion status.

    The table is keyed by file name, so loads are idempotent: reloading a file replaces its loaded
    and quarantined records in a single write, without creating duplicates.
    """

    def __init__(self, spark: SparkSession, path: str, layout: FileLayout) -> None:
        self.layout = layout
        self._table = StoredTable(
            spark, path, key=["file_name"], partition_by=["status"]
        )

    def load_folder(self, folder: str, keep_existing: bool = True) -> IngestedFiles:
        """Upsert all files in a folder, or overwrite the table if `keep_existing` is False."""
        records = read_records(self._table.spark, folder, self.layout.separator)
        return self._load(records, keep_existing)

    def load_records(
        self, records: DataFrame, keep_existing: bool = True
    ) -> IngestedFiles:
        """Load complete files already split into `file_name`, `record_id` and `raw_text` rows."""
        return self._load(renumber_records(records), keep_existing)

    def rows(self) -> DataFrame:
        """Return the loaded rows with their sort keys, `file_name` and `record_no`."""
        return self._with_status(LOADED).select(
            "file_name", "record_no", *self.layout.columns
        )

    def messages(self) -> DataFrame:
        """Return the loaded rows as a message table, with `row_id` in file and record order."""
        ordered = with_sort_id(self.rows(), ["file_name", "record_no"], "row_id")
        return checkpoint(ordered.select("row_id", *self.layout.columns))

    def quarantine(self) -> DataFrame:
        """Return the rejected records with their raw text and rejection `reason`."""
        return self._with_status(REJECTED).select(
            "file_name", "record_no", "reason", "raw_text"
        )

    def _load(self, numbered_records: DataFrame, keep_existing: bool) -> IngestedFiles:
        write = self._table.upsert if keep_existing else self._table.replace
        write(parse_numbered_records(numbered_records, self.layout))
        return self

    def _with_status(self, status: str) -> DataFrame:
        return self._table.read().filter(F.col("status") == status)


def ingest_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the empty, header, rejected, filtered and loaded records in each input file."""
    records = read_table(spark, data_dir, "file_records")
    parsers = [
        partial(parse_records, records.filter(F.col("layout") == name), layout)
        for name, layout in LAYOUTS.items()
    ]
    unknown_layout_df = records.filter(~F.col("layout").isin(*LAYOUTS)).withColumn(
        "status", F.when(F.col("raw_text") == "", EMPTY).otherwise(REJECTED)
    )
    status_counts = [
        F.count_if(F.col("status") == status).alias(f"n_{status}")
        for status in (EMPTY, HEADER, REJECTED, FILTERED, LOADED)
    ]
    by_file = union_all(
        [*run_concurrently(spark, *parsers), unknown_layout_df]
    ).groupBy("file_name", "layout")
    return by_file.agg(F.count("*").alias("n_records"), *status_counts)
