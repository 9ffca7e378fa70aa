"""Map-side joins of lookup data to documents, without shuffling the text.

A shuffle join sends the whole corpus over the network to attach a few bytes per row. Here only the
join keys are shuffled, each with the ID of its *page*: a range of consecutive rows in one Parquet
file. The keys are joined to the lookup data, and each page's matches are written to one *sidecar*
file in the shared folder. Any task that later scans the page reads its sidecar.

A page is identified by file path and row index, so it is stable across input splits and retries.
Every page gets a sidecar, even if empty, so a missing file raises an error instead of silently
dropping matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicmood.llm.files import memory_map, publish
from topicmood.llm.tasks import (
    Batches,
    Columns,
    split_by_shard,
    columns_of,
    map_batches,
)
from topicmood.llm.words import slice_batches
from topicmood.operators.lookup import LookupTable
from topicmood.runtime import make_scratch_path, stash

# Rows per page. A task holds one page's matches in memory at a time.
PAGE_ROWS = 2**14

_SUPPORTED_JOIN_TYPES = ("inner", "left", "left_anti")


def map_side_join(
    rows: DataFrame, lookup: LookupTable, how: str = "inner"
) -> DataFrame:
    """Join `rows` to `lookup`, using a broadcast if it is small enough, else a `SidecarTable`."""
    if lookup.is_small:
        return lookup.join(rows, how)
    return SidecarTable(rows, lookup.table, lookup.on).join(how)


class SidecarTable:
    """Lookup data stored as sidecar files, partitioned by the pages of the matching `rows`.

    `lookup_df` must have at most one row per join key `on`, while `rows` may have any number. Keys
    are integers, strings or bytes, and null keys never match. If `rows` is not a direct Parquet
    scan, it is materialized first. Sidecars are written to a new `folder`, which must exist for as
    long as the results are in use.
    """

    def __init__(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        on: Sequence[str],
        folder: str | None = None,
    ) -> None:
        self._findings, self._on = lookup_df, list(on)
        self._rows = rows if _is_parquet_scan(rows) else stash(rows)
        self._folder = folder or make_scratch_path(rows.sparkSession, "sidecars")
        metadata = self._rows.metadataColumn("_metadata")
        page_id = F.xxhash64(
            metadata["file_path"], F.floor(metadata["row_index"] / PAGE_ROWS)
        )
        self._page = page_id.alias("shard")
        self._key = F.to_json(F.struct(*on))

        # Deduplicate so that even a hot key contributes only one row per page.
        page_keys = self._rows.select(*on, page_id.alias("_page")).distinct()
        packed = lookup_df.select(*on, F.struct("*").alias("_found"))
        joined = page_keys.join(packed.hint("merge"), self._on, "left").select(
            F.col("_page").alias("shard"),
            F.when(F.col("_found").isNotNull(), self._key).alias("key"),
            F.col("_found").alias("found"),
        )
        by_page = joined.repartition("shard").sortWithinPartitions("shard")
        written = map_batches(
            by_page, partial(_write, folder=self._folder), "shard bigint"
        )
        written.write.format("noop").mode("append").save()

    def join(self, how: str = "inner") -> DataFrame:
        """Return the equivalent of `rows.join(lookup_df, on, how)` for inner, left or left_anti."""
        schema = self._rows.join(self._findings, self._on, how).schema
        return self._map(partial(map, columns_of), schema.toNullable(), how)

    def map_texts(
        self,
        kernel: Callable[[pa.RecordBatch], Columns],
        schema: StructType | str,
        how: str,
    ) -> DataFrame:
        """Fuse `join` and `tasks.map_texts`, so that rows are serialized to Python only once."""
        return self._map(lambda joined: map(kernel, slice_batches(joined)), schema, how)

    def _map(
        self,
        kernel: Callable[[Batches], Iterable[Columns]],
        schema: StructType | str,
        how: str,
    ) -> DataFrame:
        if how not in _SUPPORTED_JOIN_TYPES:
            raise ValueError(f"how must be one of {_SUPPORTED_JOIN_TYPES}, not {how!r}")
        join_batches = partial(_join_sidecars, folder=self._folder, how=how)
        paged = self._rows.select(
            self._page, self._key.alias("key"), F.struct("*").alias("row")
        )
        return map_batches(paged, lambda batches: kernel(join_batches(batches)), schema)


def _is_parquet_scan(rows: DataFrame) -> bool:
    """Return whether `rows` is a Parquet scan with only projections and filters applied."""
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def _write(batches: Batches, folder: str) -> Iterator[Columns]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for page_id, page_batches in split_by_shard(batches):
        matches = pa.concat_batches(
            [b.select(["key", "found"]).drop_null() for b in page_batches]
        )
        with publish(f"{folder}/{page_id}.arrow") as file:
            with pa.ipc.new_stream(file, matches.schema, options=options) as writer:
                writer.write_batch(matches)
        yield {"shard": [page_id]}


def _join_sidecars(batches: Batches, folder: str, how: str) -> Batches:
    for page_id, page_batches in split_by_shard(batches):
        sidecar = pa.ipc.open_stream(
            memory_map(f"{folder}/{page_id}.arrow")
        ).read_next_batch()
        for batch in page_batches:
            indices = pc.index_in(batch["key"], sidecar["key"])
            joined = pa.record_batch(
                _fields(sidecar["found"].take(indices)) | _fields(batch["row"])
            )
            if how != "left":
                joined = joined.filter(
                    indices.is_valid() if how == "inner" else indices.is_null()
                )
            if len(joined):
                yield joined


def _fields(structs: pa.StructArray) -> dict[str, pa.Array]:
    return dict(zip(structs.type.names, structs.flatten()))
