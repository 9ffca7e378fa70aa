"""Tests for file ingestion. All files are synthetic, with some deliberately malformed records."""

import csv
import io
import random
from collections import Counter

import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import write_tables
from topicmood.plans import ingestion_sql
from topicmood.plans.ingestion import IngestedFiles, ingest_file_report
from topicmood.sources.delimited import CSV_HEADER, TSV, TSV_HEADER
from topicmood.sources.records import read_records


def deliver(folder, files):
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def ingest(spark, tmp_path, layout, files):
    table = IngestedFiles(spark, str(tmp_path / "table"), layout)
    return table.load_folder(deliver(tmp_path / "files", files))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_arbitrary_text_round_trips_across_file_splits(
    spark, tmp_path, set_conf, line_end
):
    rng = random.Random(0)
    fragments = [
        "word",
        "é😀",
        " ",
        '"',
        '""',
        "\t",
        "\n",
        "\n\n",
        "\r\n",
        "\\",
        '"\n"',
        '\t"',
    ]
    texts = [
        "x" + "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(400)
    ]
    texts[200] = "a field that spans many splits\n" * 100
    rows = [(n, "topic", 1, text, text[::-1], "end") for n, text in enumerate(texts, 1)]
    content = io.StringIO()
    csv.writer(content, delimiter="\t", lineterminator=line_end).writerows(rows)

    set_conf("spark.sql.files.maxPartitionBytes", "700")
    loaded_df = ingest(spark, tmp_path, TSV, {"a b+c%.tsv": content.getvalue()}).rows()
    assert_same_rows(loaded_df, [("a b+c%.tsv", row[0], *row) for row in rows])


@pytest.mark.parametrize("split_bytes", ["9", "1m"])
def test_unbalanced_quote_does_not_affect_other_records(
    spark, tmp_path, set_conf, split_bytes
):
    lines = [
        '0\t"never closed',
        "1\tfine",
        '2\ta 5" nail',
        '3\tsix feet 2"\tx',
        '4\t"nor is this',
    ]
    lines += ['5\t"three\n\nlines"', '6\t"nor this', "7\tend"]
    set_conf("spark.sql.files.maxPartitionBytes", split_bytes)
    records_df = read_records(
        spark, deliver(tmp_path / "files", {"a": "\n\n".join(lines)}), "\t"
    )
    assert_same_rows(
        records_df, [("a", record_no, line) for record_no, line in enumerate(lines, 1)]
    )


def test_unclosed_quote_does_not_cause_partition_skew(spark, tmp_path, set_conf):
    lines = ['1\t"never closed', *[f"{n}\tfine" for n in range(2, 400)]]
    set_conf("spark.sql.files.maxPartitionBytes", "500")
    records_df = read_records(
        spark, deliver(tmp_path / "files", {"a": "\n".join(lines)}), "\t"
    )
    rows = records_df.selectExpr("raw_text", "spark_partition_id() AS task").collect()
    assert sorted(row.raw_text for row in rows) == sorted(lines)
    assert max(Counter(row.task for row in rows).values()) < 100


def test_very_large_record_loads_as_single_row(spark, tmp_path):
    text = f"77\t{'x' * 1020}\n" * (66 * 1024)
    table = ingest(spark, tmp_path, TSV, {"a": f'1\tt\t0\t"{text}"\n2\tt\t1\tshort\n'})
    sizes_df = table.rows().selectExpr("record_no", "message_id", "octet_length(text)")
    assert_same_rows(sizes_df, [(1, 1, 66 * 2**20), (2, 2, 5)])


def test_reads_nested_files_and_rejects_hidden_data_files_by_name(spark, tmp_path):
    files = {"a.tsv": "\ufeff1\n", "sub/c.tsv": "3\n", "sub/_SUCCESS": ""}
    records_df = read_records(spark, deliver(tmp_path / "a b%", files), "\t")
    assert_same_rows(records_df, [("a.tsv", 1, "1"), ("sub/c.tsv", 1, "3")])
    with pytest.raises(ValueError, match=r"/_b\.tsv.*/sub/\.d\.tsv"):
        read_records(
            spark, deliver(tmp_path / "a b%", {"_b.tsv": "2", "sub/.d.tsv": "4"}), "\t"
        )


def test_records_from_table_are_numbered_without_gaps(spark, tmp_path):
    rows = [("a", 90, "2"), ("a", 7, "1"), ("a", 8, ""), ("b", 5, "3")]
    records_df = spark.createDataFrame(rows, ["file_name", "record_id", "raw_text"])
    loaded_df = IngestedFiles(spark, str(tmp_path), TSV).load_records(records_df).rows()
    expected = [("a", 1, 1), ("a", 2, 2), ("b", 1, 3)]
    assert_same_rows(loaded_df.select("file_name", "record_no", "message_id"), expected)


def test_malformed_records_are_quarantined_with_their_record_numbers(spark, tmp_path):
    lines = [
        '+1\t t \t-1\t"NA"\tnan\t""',
        "",
        "2\tt\t1\ta\tb\tc\td",
        "9223372036854775808\tt\t1",
        "4\tt\t1.0",
        " 5\tt\t1",
        "N/A\tshort",
    ]
    table = ingest(spark, tmp_path, TSV, {"a": "\n".join(lines)})
    valid_rows = [("a", 1, 1, " t ", -1), ("a", 6, None, "short", None)]
    assert_same_rows(table.rows(), [(*row, None, None, None) for row in valid_rows])
    reasons = {
        2: "too many fields",
        3: "bad message_id",
        4: "bad label",
        5: "bad message_id",
    }
    assert_same_rows(
        table.quarantine(), [("a", n, reasons[n], lines[n]) for n in reasons]
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "a": '\n"class"\textra\ttweet_id\tclass\n1e0\tx\t7\t0\ninf\tx\t8\n\tx\t9\n1d\tx\t10\n',
        "b": "tweet_text\tclass\tTopic\nhello\t.5\tignored\n",
        "c": "class\n",
        "d": "",
    }
    table = ingest(spark, tmp_path, TSV_HEADER, files)
    expected = [("a", 2, 7, None, 1.0, None), ("b", 2, None, None, 0.5, "hello")]
    assert_same_rows(table.rows().drop("categories", "concepts"), expected)
    assert_same_rows(table.quarantine().drop("raw_text"), [("a", 5, "bad label")])


def test_drops_unavailable_and_neutral_messages_only_on_exact_match(spark, tmp_path):
    content = 'tweet_text,classification\nNot Available,positive\nx,neutral\n"a, b",Neutral\n,'
    loaded_df = ingest(spark, tmp_path, CSV_HEADER, {"a": content}).rows()
    assert_same_rows(
        loaded_df.select("polarity", "text"), [("Neutral", "a, b"), (None, None)]
    )


def test_reloading_file_overwrites_only_its_rows(spark, tmp_path):
    table = ingest(spark, tmp_path, TSV, {"b": "1\nbad\n3\n", "a": "4\n"})
    table.load_folder(str(tmp_path / "files"))
    assert (table.rows().count(), table.quarantine().count()) == (3, 1)

    table.load_folder(deliver(tmp_path / "corrected", {"b": "2\n1\n"}))
    assert [row.message_id for row in table.messages().orderBy("row_id").collect()] == [
        4,
        2,
        1,
    ]
    assert table.quarantine().count() == 0


def test_empty_folder_produces_empty_table(spark, tmp_path):
    assert ingest(spark, tmp_path, TSV_HEADER, {}).rows().count() == 0


def test_report_rejects_unknown_layouts_and_counts_blank_files(spark, tmp_path):
    records = [
        ("a", "xml", "<a/>"),
        ("a", "xml", ""),
        ("a", "tsv", "1"),
        ("b", "csv_header", ""),
    ]
    columns = ("record_id", "file_name", "layout", "raw_text")
    rows = [dict(zip(columns, (n, *record))) for n, record in enumerate(records)]
    input_dir = write_tables(tmp_path, {"file_records": rows})
    report_df = ingest_file_report(spark, input_dir)
    assert assert_matches_sql(report_df, ingestion_sql.RECORDS_PER_FILE, input_dir) == 3


def test_record_splitting_sends_no_text_to_python_workers(spark, tmp_path, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    lines = [f"{n}\t{'word ' * 100}" for n in range(2000)]
    records_df = read_records(
        spark, deliver(tmp_path / "files", {"a.tsv": "\n".join(lines)}), "\t"
    )
    assert_same_rows(
        records_df, [("a.tsv", n, line) for n, line in enumerate(lines, 1)]
    )

    plan_nodes = [records_df._jdf.queryExecution().executedPlan()]
    bytes_sent = 0
    while plan_nodes:
        node = plan_nodes.pop()
        plan_nodes += map(node.children().apply, range(node.children().size()))
        if node.metrics().contains("pythonDataSent"):
            bytes_sent += node.metrics().apply("pythonDataSent").value()
    assert 0 < bytes_sent < 4 * len(lines)
