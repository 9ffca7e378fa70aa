"""Legacy ARC to WARC conversion with payload deduplication, and a WARC reader.

The first pass computes each capture's payload digest, which Spark uses to decide which captures
become revisit records. The second pass rewrites each file. Files are streamed, and payloads are
never shuffled.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import Any, BinaryIO
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmood.llm.archive_records import (
    ArcRecord,
    digest,
    read_arc,
    read_warc,
    split_http,
    build_warc_record,
)
from topicmood.llm.files import open_unzipped, publish
from topicmood.llm.tasks import Batches, Columns, map_batches, compute_shard_count
from topicmood.operators.lookup import LookupTable
from topicmood.runtime import ScratchSpace, stash
from topicmood.sources.files import HadoopFolder

# Standard WARC profile URI for a revisit whose payload is identical to an earlier one.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"

FILES_PER_TASK = 2
# Approximate size of an output batch. Each row counts as `_ROW_BYTES` plus its payload size.
_BATCH_BYTES = 2**23
_ROW_BYTES = 2**10

_CAPTURE_SCHEMA = (
    "path string, number bigint, record_id string, url string, date string, "
    "http_headers string, payload_bytes bigint, payload_digest string"
)
_RECORD_SCHEMA = (
    "path string, record_type string, record_id string, url string, date string, refers_to string, "
    "payload_digest string, http_headers string, payload binary"
)

Row = dict[str, Any]


def convert_arc(
    files: DataFrame,
    output_folder: str,
    precedence: Sequence[Column | str] = ("date",),
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Convert the ARC file at each `path` to WARC, and return `path`, `source` and `n_records`.

    Version blocks become `warcinfo` records, HTTP captures `response` and all others `resource`.
    HTTP captures with identical payloads of at least `min_revisit_bytes` are deduplicated: the first
    by `precedence` remains a response, and the rest become `revisit` records that refer to it.
    `precedence` may use `url`, `date` and `http_headers`. Nulls sort first, and ties are broken by
    file path and record number.

    Record IDs and file names are derived from the source paths, so reruns are idempotent. Null
    paths, duplicate paths and other columns are ignored, and empty input writes no files. Empty
    payloads get no special treatment. A corrupt file fails the job with an error naming its path.
    """
    sources = files.select("path").dropna().distinct()
    with ScratchSpace(files.sparkSession) as scratch:
        captures = _map_files(sources, _list_captures, _CAPTURE_SCHEMA)
        captures = captures.filter(F.col("payload_bytes") >= min_revisit_bytes)
        capture = F.struct(
            F.struct(*precedence), "path", "number", "record_id", "url", "date"
        )
        captures = scratch.stash(
            captures.select("payload_digest", capture.alias("capture"))
        )
        convert = partial(
            _convert_file, folder=HadoopFolder(files.sparkSession, output_folder).uri()
        )
        sources_with_revisits = sources.join(_find_revisits(captures), "path", "left")
        schema = "path string, source string, n_records bigint"
        return stash(
            _map_files(sources_with_revisits, convert, schema, sources.count())
        )


def read_warc_files(files: DataFrame) -> DataFrame:
    """Read the plain or gzipped WARC file at each `path`, returning one row per record.

    `payload_digest` is Base32 without the algorithm prefix. A revisit has the digest of the full
    payload, an empty `payload`, and its original's `record_id` in `refers_to`. Null paths and other
    columns are ignored, duplicate paths are read once per occurrence, and empty input returns no
    rows.
    """
    return _map_files(files.select("path").dropna(), _list_records, _RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, name: Column) -> DataFrame:
    """Return the captures in `read_warc_files` output, each with its full payload size.

    `name` is an expression that identifies a capture, such as its URL. A revisit also gets its
    original's name as `original_name`; if the original is missing, both that and the size are null.
    Null names are preserved, and empty input returns no rows. Record IDs must be unique.
    """
    captures = records.filter(
        F.col("record_type").isin("response", "resource", "revisit")
    )
    size = F.octet_length("payload").cast("long").alias("size")
    metadata_cols = ("record_id", "refers_to", "record_type", "payload_digest")
    captures = stash(captures.select(name.alias("name"), size, *metadata_cols))
    originals = captures.filter("record_type != 'revisit'").selectExpr(
        "record_id AS refers_to", "name AS original_name", "size AS original_size"
    )
    revisited = originals.join(
        captures.select("refers_to").distinct(), "refers_to", "left_semi"
    )
    resolved = LookupTable(revisited, ["refers_to"]).join(
        captures, "left", spread_by=["record_id"]
    )
    full_size = "if(record_type = 'revisit', original_size, size) AS payload_bytes"
    return resolved.selectExpr("name", *metadata_cols, full_size, "original_name")


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Collect `revisits` per `path`: each one's `number` and its original's ID, URL and date."""
    payloads = captures.groupBy("payload_digest").agg(
        F.min("capture").alias("first"), F.count("*").alias("n")
    )
    originals = payloads.filter("n > 1").select(
        "payload_digest", "first.record_id", "first.url", "first.date"
    )
    locations = captures.selectExpr(
        "payload_digest",
        "capture.path",
        "capture.number",
        "capture.record_id AS own_id",
    )
    duplicates = LookupTable(originals, ["payload_digest"]).join(
        locations, spread_by=["own_id"]
    )
    revisits_agg = F.expr("collect_list((number, record_id, url, date)) AS revisits")
    return duplicates.filter("own_id != record_id").groupBy("path").agg(revisits_agg)


def _map_files(
    files: DataFrame,
    file_fn: Callable[..., Iterator[Row]],
    schema: str,
    n_files: int | None = None,
) -> DataFrame:
    """Call `file_fn` with each row of `files` as keyword arguments, a few files per task."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        n_bytes = 0

        def assign_batch_id(row: Row) -> int:
            nonlocal n_bytes
            n_bytes += _ROW_BYTES + len(row.get("payload", b""))
            return n_bytes // _BATCH_BYTES

        rows = (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in file_fn(**file)
        )
        for _, group in groupby(rows, assign_batch_id):
            batch_rows = list(group)
            yield {name: [row[name] for row in batch_rows] for name in batch_rows[0]}

    n_files = files.count() if n_files is None else n_files
    n_partitions = compute_shard_count(files.sparkSession, n_files, FILES_PER_TASK)
    return map_batches(files.repartition(n_partitions), process_partition, schema)


def _read_records[Record](
    path: str, parse: Callable[[BinaryIO], Iterator[Record]]
) -> Iterator[Record]:
    try:
        with open_unzipped(path) as stream:
            yield from parse(stream)
    except (OSError, ValueError) as error:
        raise ValueError(f"can't read {path}: {error}") from error


def _list_captures(path: str) -> Iterator[Row]:
    for record in _read_records(path, read_arc):
        if record.is_http:
            http_headers, payload = record.split()
            yield {
                "path": path,
                "number": record.number,
                "record_id": _record_id(path, record),
                "url": _target_uri(record),
                "date": record.date,
                "http_headers": http_headers.decode("latin-1"),
                "payload_bytes": len(payload),
                "payload_digest": digest(payload),
            }


def _convert_file(path: str, revisits: list[Row] | None, folder: str) -> Iterator[Row]:
    originals = {revisit["number"]: revisit for revisit in revisits or ()}
    stem = re.sub("[^A-Za-z0-9-]+", "-", posixpath.basename(path).partition(".arc")[0])
    file_name = f"{stem}-{digest(path.encode())[:12].lower()}.warc.gz"
    n_records = 0
    with publish(f"{folder}/{file_name}") as output:
        for record in _read_records(path, read_arc):
            type_headers, block = _to_warc_record(
                record, file_name, originals.get(record.number)
            )
            common_headers = {
                "WARC-Record-ID": _record_id(path, record),
                "WARC-Date": record.date,
            }
            output.write(build_warc_record(type_headers | common_headers, block))
            n_records += 1
    yield {"path": f"{folder}/{file_name}", "source": path, "n_records": n_records}


def _to_warc_record(
    record: ArcRecord, file_name: str, original: Row | None
) -> tuple[Row, bytes]:
    """Return the type-specific WARC headers and the content block for an ARC record."""
    if record.is_version_block:
        info = {
            "WARC-Type": "warcinfo",
            "WARC-Filename": file_name,
            "Content-Type": "text/plain",
        }
        return info, record.block
    http_headers, payload = record.split()
    ip = record.fields["ip"]
    headers = {
        "WARC-Type": "response" if record.is_http else "resource",
        "WARC-Target-URI": _target_uri(record),
        "WARC-IP-Address": None if ip in ("0.0.0.0", "0", "-") else ip,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": (
            HTTP_RESPONSE_CONTENT_TYPE
            if record.is_http
            else record.fields["content_type"]
        ),
    }
    if original is None:
        return headers, record.block
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return headers | revisit_headers, http_headers


def _list_records(path: str) -> Iterator[Row]:
    for headers, block in _read_records(path, read_warc):
        is_http = headers.get("content-type", "").startswith("application/http")
        http_headers, payload = split_http(block) if is_http else (b"", block)
        yield {
            "path": path,
            "record_type": headers.get("warc-type"),
            "record_id": headers.get("warc-record-id"),
            "url": headers.get("warc-target-uri"),
            "date": headers.get("warc-date"),
            "refers_to": headers.get("warc-refers-to"),
            "payload_digest": headers.get("warc-payload-digest", "").rpartition(":")[2]
            or None,
            "http_headers": http_headers.decode("latin-1"),
            "payload": payload,
        }


def _record_id(path: str, record: ArcRecord) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{record.number}').urn}>"


def _target_uri(record: ArcRecord) -> str:
    """Return the record's URL with spaces and control characters percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), record.url)
