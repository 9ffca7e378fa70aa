"""Tests for ARC and WARC handling on synthetic archives, some of them deliberately corrupted."""

import base64
import gzip
import hashlib
import io
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import table
from topicmood.llm.archive_records import read_arc, read_warc, build_warc_record
from topicmood.llm.web_archives import convert_arc, read_warc_files, resolve_revisits

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# Mimics ARC and WARC record headers, so readers must use the declared length to find its end.
HEADER_LIKE_PAYLOAD = (
    b"\n\nhttp://x/ 0.0.0.0 19990101000000 text/html 5\r\n\r\nWARC/1.1\r\n\xff\x00"
)
LARGE_PAYLOAD = b"0123456789" * 300_000


def build_arc_file(version, *captures):
    extra_fields = " 200 - - 0 test.arc" if version == 2 else ""
    header_record = (
        "filedesc://test.arc",
        "19960101000000",
        f"{version} 0 test\nfields\n".encode(),
    )
    return b"".join(
        f"{url} 192.0.2.1 {date} text/plain{extra_fields} {len(block)}\n".encode()
        + block
        + b"\n"
        for url, date, block in (header_record, *captures)
    )


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    arc_dir = tmp_path_factory.mktemp("arc")
    first_arc = build_arc_file(
        1,
        ("http://a/late copy", "20010203040506", HTTP_HEADERS + HEADER_LIKE_PAYLOAD),
        ("http://a/empty", "199701010000", HTTP_HEADERS),
        ("http://a/tie", "199701010000", HTTP_HEADERS),
        ("dns:a", "19970101000000", HEADER_LIKE_PAYLOAD),
    )
    second_arc = build_arc_file(
        2, ("http://b/early", "19980101000000", HTTP_HEADERS + HEADER_LIKE_PAYLOAD)
    )
    third_arc = build_arc_file(
        1, ("https://b/large", "19980101000000", HTTP_HEADERS + LARGE_PAYLOAD)
    )
    (arc_dir / "_one.arc").write_bytes(first_arc)
    (arc_dir / "two.arc.gz").write_bytes(
        gzip.compress(second_arc) + gzip.compress(third_arc)
    )
    (arc_dir / "none.arc").write_bytes(b"")
    paths = [(str(path),) for path in arc_dir.iterdir()]
    return table(spark, [*paths, *paths, (None,)], "path string")


def test_arc_v1_and_v2_round_trip_through_warc(sources, tmp_path):
    files_df = convert_arc(sources, str(tmp_path))
    records_df = read_warc_files(files_df)
    assert sorted(row.n_records for row in files_df.collect()) == [0, 4, 5]
    columns = ["name", "record_type", "payload_bytes", "original_name"]
    assert sorted(
        resolve_revisits(records_df, F.col("url")).select(columns).collect()
    ) == [
        ("dns:a", "resource", len(HEADER_LIKE_PAYLOAD), None),
        ("http://a/empty", "response", 0, None),
        ("http://a/late%20copy", "revisit", len(HEADER_LIKE_PAYLOAD), "http://b/early"),
        ("http://a/tie", "revisit", 0, "http://a/empty"),
        ("http://b/early", "response", len(HEADER_LIKE_PAYLOAD), None),
        ("https://b/large", "response", len(LARGE_PAYLOAD), None),
    ]

    records = records_df.collect()
    by_url = {row.url: row for row in records}
    revisit = by_url["http://a/late%20copy"]
    assert revisit.date == "2001-02-03T04:05:06Z"
    assert (revisit.http_headers, revisit.payload) == (HTTP_HEADERS.decode(), b"")
    assert (
        revisit.payload_digest
        == base64.b32encode(hashlib.sha1(HEADER_LIKE_PAYLOAD).digest()).decode()
    )
    assert (by_url["http://b/early"].payload, by_url["https://b/large"].payload) == (
        HEADER_LIKE_PAYLOAD,
        LARGE_PAYLOAD,
    )
    assert (
        by_url[None].record_type == "warcinfo"
        and len({row.record_id for row in records}) == 9
    )


def test_conversion_is_idempotent_and_respects_min_revisit_bytes(sources, tmp_path):
    def convert_and_read_files():
        convert_arc(sources, str(tmp_path), precedence=["url"], min_revisit_bytes=1)
        return {path: path.read_bytes() for path in Path(tmp_path).iterdir()}

    files = convert_and_read_files()
    assert files == convert_and_read_files() and len(files) == 3
    records = read_warc(io.BytesIO(gzip.decompress(b"".join(files.values()))))
    revisits = [headers for headers, _ in records if headers["warc-type"] == "revisit"]
    assert [headers["warc-target-uri"] for headers in revisits] == ["http://b/early"]


def test_empty_input_returns_no_records(spark, tmp_path):
    files_df = convert_arc(table(spark, [], "path string"), str(tmp_path))
    assert resolve_revisits(read_warc_files(files_df), F.col("url")).collect() == []


@pytest.mark.parametrize(
    "damaged",
    [
        build_arc_file(1, ("http://a/", "19970101000000", b"cut short"))[:-4],
        build_arc_file(3),
        build_arc_file(2) + b"http://a/ 192.0.2.1 19970101000000 text/html 1\nx\n",
        build_arc_file(1) + b"http://a/ 192.0.2.1 19970101000000 text/html many\n",
        b"http://a/ 192.0.2.1 19970101000000 text/html 1\nx\n",
    ],
)
def test_malformed_arc_file_raises(damaged):
    with pytest.raises(ValueError):
        list(read_arc(io.BytesIO(damaged)))


def test_modified_block_fails_digest_check():
    record = gzip.decompress(build_warc_record({"WARC-Type": "resource"}, b"payload"))
    with pytest.raises(ValueError, match="digest"):
        list(read_warc(io.BytesIO(record.replace(b"payload", b"PAYLOAD"))))


@pytest.mark.parametrize("version", [1, 2])
def test_parses_urls_and_content_types_with_spaces(version):
    url = "http://a/b c 19990101 d"
    content_type = "text/html; charset=utf-8"
    archive = build_arc_file(version, (url, "20010203040506", b"body"))
    _, record = read_arc(
        io.BytesIO(archive.replace(b"text/plain", content_type.encode()))
    )
    assert (record.url, record.date, record.block) == (
        url,
        "2001-02-03T04:05:06Z",
        b"body",
    )
    assert (record.fields["ip"], record.fields["content_type"]) == (
        "192.0.2.1",
        content_type,
    )


def test_arc_and_warc_readers_preserve_very_long_url(spark, tmp_path):
    url = "http://a/" + "x" * 2**21
    (tmp_path / "long.arc").write_bytes(
        build_arc_file(2, (url, "20010203040506", HTTP_HEADERS + b"body"))
    )
    sources = table(spark, [(str(tmp_path / "long.arc"),)], "path string")
    records_df = read_warc_files(convert_arc(sources, str(tmp_path / "warc")))
    assert records_df.filter("url IS NOT NULL").select("url", "payload").collect() == [
        (url, b"body")
    ]
