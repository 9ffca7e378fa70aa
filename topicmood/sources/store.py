"""Versioned Parquet result tables with atomic commits.

Each write goes to a new numbered folder under the table path and becomes visible only once its
commit marker is written. As a result, a failed job leaves the table unchanged, a table can be
overwritten from its own rows, and nothing is ever deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicmood.operators.lookup import LookupTable
from topicmood.runtime import checkpoint, union_all
from topicmood.sources.files import HadoopFolder

# Once a read has to merge this many versions, the next upsert compacts the newest ones.
MAX_VERSIONS = 16
# Compaction adds an older version only if it is at most this many times the size of the newer ones
# combined. A row is thus rewritten about log n times in n upserts, and a small batch leaves most of
# the data untouched.
COMPACTION_RATIO = 2
# Maximum rows per Parquet page for keyed tables, whose files are sorted by key.
PAGE_ROWS = 2**11
# Reads for up to this many values of the first key column use predicate pushdown to skip pages.
MAX_PUSHDOWN_KEYS = 100

_VERSION_NAME_PATTERN = re.compile(
    r"(?P<number>\d{8})-(?P<kind>full|changes|since(?P<since>\d+))(-batch(?P<batch>\d+))?-\w{8}"
)
_LAYOUT_FILE = "_layout.json"
_COMMITTED = "_COMMITTED"


class _Version(NamedTuple):
    number: int
    name: str
    # The earliest version number whose rows this version includes.
    since: int
    batch: int | None


class StoredTable:
    """A versioned table at `path`. Upserts match on the `key` columns, which must not be null."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self._partition_by = list(partition_by)
        self._folder = HadoopFolder(spark, self.path)

    def exists(self) -> bool:
        return any(self._current())

    def has_batch(self, batch: int) -> bool:
        """Return whether the latest commit came from this micro-batch, which indicates a replay."""
        latest_version = next(self._current(), None)
        return latest_version is not None and latest_version.batch == batch

    def schema(self) -> StructType:
        return self._layout(self._readable()[0])[0]

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes don't affect the returned DataFrame."""
        versions = self._readable()
        return _newest(
            list(map(self._read_version, versions)), self._layout(versions[0])[1]
        )

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read rows matching `keys_df` on some or all key columns. Other rows are not shuffled."""
        key_lookup = LookupTable(keys_df.distinct(), keys_df.columns)
        pushdown_filter = _build_pushdown_filter(key_lookup.table)
        dfs = [
            self._read_version(version).filter(pushdown_filter)
            for version in self._readable()
        ]
        return _newest([key_lookup.join(df, "left_semi") for df in dfs], self.key)

    def replace(self, rows: DataFrame, batch: int | None = None) -> StoredTable:
        """Overwrite the table with `rows`."""
        return self._write(rows, "full", batch)

    def upsert(self, rows: DataFrame, batch: int | None = None) -> StoredTable:
        """Replace all stored rows for each key in `rows`. Only the changes are written."""
        if not self.key:
            raise ValueError(f"the table at {self.path} has no key to upsert by")
        versions = list(self._current())
        if not versions:
            return self.replace(rows, batch)
        if len(versions) < MAX_VERSIONS:
            return self._write(rows, "changes", batch)
        sizes = [self._folder.size(version.name) for version in versions]
        n_compacted = 1
        while n_compacted < len(sizes) and sizes[n_compacted] <= COMPACTION_RATIO * sum(
            sizes[:n_compacted]
        ):
            n_compacted += 1
        existing_dfs = map(self._read_version, versions[:n_compacted])
        compacted_df = _newest([checkpoint(rows), *existing_dfs], self.key)
        return self._write(
            compacted_df, f"since{versions[n_compacted - 1].since}", batch
        )

    def superseded(self) -> list[str]:
        """List the folders that new readers no longer need, for a retention policy to expire."""
        active_versions = list(self._current())
        older_versions = [
            v
            for v in self._versions()
            if active_versions and v.number < active_versions[0].number
        ]
        return [
            f"{self.path}/{version.name}"
            for version in older_versions
            if version not in active_versions
        ]

    def _write(self, rows: DataFrame, kind: str, batch: int | None) -> StoredTable:
        version_number = (
            max((version.number for version in self._versions()), default=0) + 1
        )
        batch_suffix = "" if batch is None else f"-batch{batch}"
        version_name = (
            f"{version_number:08d}-{kind}{batch_suffix}-{uuid.uuid4().hex[:8]}"
        )
        writer = rows.write
        if self.key:
            sorted_df = rows.sortWithinPartitions(*self._partition_by, *self.key)
            writer = sorted_df.write.option("parquet.page.row.count.limit", PAGE_ROWS)
        writer.parquet(
            f"{self.path}/{version_name}", partitionBy=self._partition_by or None
        )
        layout = {"schema": rows.schema.jsonValue(), "key": self.key}
        self._folder.write_text(f"{version_name}/{_LAYOUT_FILE}", json.dumps(layout))
        self._folder.write_text(f"{version_name}/{_COMMITTED}", "")
        return self

    def _layout(self, version: _Version) -> tuple[StructType, list[str]]:
        layout = json.loads(self._folder.read_text(f"{version.name}/{_LAYOUT_FILE}"))
        return StructType.fromJson(layout["schema"]), layout["key"]

    def _read_version(self, version: _Version) -> DataFrame:
        schema, _ = self._layout(version)
        df = self.spark.read.schema(schema).parquet(f"{self.path}/{version.name}")
        return df.select(schema.names)

    def _versions(self) -> list[_Version]:
        versions = []
        for match in filter(
            None, map(_VERSION_NAME_PATTERN.fullmatch, self._folder.names())
        ):
            since = {"full": 0, "changes": match["number"]}.get(
                match["kind"], match["since"]
            )
            batch = match["batch"] and int(match["batch"])
            versions.append(_Version(int(match["number"]), match[0], int(since), batch))
        return sorted(versions)

    def _readable(self) -> list[_Version]:
        versions = list(self._current())
        if not versions:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return versions

    def _current(self) -> Iterator[_Version]:
        """Yield the committed versions that have not been superseded, newest first."""
        superseded_from = math.inf
        for version in reversed(self._versions()):
            if version.number < superseded_from and self._folder.has(
                f"{version.name}/{_COMMITTED}"
            ):
                yield version
                superseded_from = version.since


def _build_pushdown_filter(keys_df: DataFrame) -> Column:
    """Build a Parquet pushdown filter on the first column of `keys_df`, if it has few values."""
    column_name = keys_df.columns[0]
    values = keys_df.select(column_name).distinct().head(MAX_PUSHDOWN_KEYS + 1)
    if len(values) > MAX_PUSHDOWN_KEYS:
        return F.lit(True)
    # With IN, Parquet would read every page between the minimum and maximum values.
    return reduce(
        or_, (F.col(column_name) == value for (value,) in values), F.lit(False)
    )


def _newest(dfs: list[DataFrame], key: list[str]) -> DataFrame:
    """Return each key's rows from the first DataFrame that contains it. `dfs` is newest first."""
    if len(dfs) == 1:
        return dfs[0]
    tagged_dfs = [df.withColumn("_age", F.lit(age)) for age, df in enumerate(dfs)]
    changed_keys_df = (
        union_all(tagged_dfs[:-1]).groupBy(key).agg(F.min("_age").alias("_newest"))
    )
    merged_df = union_all(tagged_dfs).join(changed_keys_df, key, "left")
    return merged_df.filter("_newest IS NULL OR _age = _newest").select(dfs[0].columns)


def save(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `rows` and read it back."""
    return StoredTable(rows.sparkSession, path).replace(rows).read()


def load(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of any table written by this library."""
    return StoredTable(spark, path).read()
