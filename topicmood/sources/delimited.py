"""Parse records from delimited message files into typed rows.

A *records* DataFrame has the columns `file_name`, `record_id` and `raw_text`, where `record_id`
orders the records within a file. `records.read_records` builds one from a directory.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmood.functions.fields import parse_number, split_fields, unquote, parse_field
from topicmood.operators.lookup import LookupTable
from topicmood.operators.messages import has_finite_label, is_polar
from topicmood.operators.ordering import number_by_id

# Possible values of a parsed record's `status`.
EMPTY = "empty"
HEADER = "header"
REJECTED = "rejected"
FILTERED = "filtered"
LOADED = "loaded"

# Maps each output column to its name in the file header.
HEADER_NAMES = {
    "message_id": "tweet_id",
    "topic": "topic",
    "label": "class",
    "polarity": "classification",
    "text": "tweet_text",
    "categories": "categories",
    "concepts": "concepts",
}


@dataclass(frozen=True)
class FileLayout:
    """A delimited file format, with its schema and an optional filter (`keeps`) for valid rows."""

    name: str
    separator: str
    has_header: bool
    columns: dict[str, str]
    keeps: Callable[[], Column] | None = None


def _build_labelled_schema(label_type: str) -> dict[str, str]:
    text_columns = dict.fromkeys(("text", "categories", "concepts"), "string")
    return {
        "message_id": "bigint",
        "topic": "string",
        "label": label_type,
        **text_columns,
    }


_POLAR_SCHEMA = {
    "message_id": "bigint",
    "topic": "string",
    "polarity": "string",
    "text": "string",
}

TSV = FileLayout("tsv", "\t", False, _build_labelled_schema("int"))
TSV_HEADER = FileLayout(
    "tsv_header", "\t", True, _build_labelled_schema("double"), has_finite_label
)
CSV_HEADER = FileLayout("csv_header", ",", True, _POLAR_SCHEMA, is_polar)
LAYOUTS = {layout.name: layout for layout in (TSV, TSV_HEADER, CSV_HEADER)}


def parse_records(records: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse records into the layout's columns, adding a `status` and any rejection `reason`."""
    fields_df = _with_field_indices(records, layout)
    fields_df = fields_df.withColumn(
        "fields", split_fields(F.col("raw_text"), layout.separator)
    )
    fields_df = fields_df.withColumns(
        {name: parse_field(F.get("fields", f"{name}_at")) for name in layout.columns}
    )

    reason = F.when(F.size("fields") > F.col("n_fields"), "too many fields")
    numeric_cols = {}
    for name, sql_type in layout.columns.items():
        if sql_type != "string":
            numeric_cols[name] = parse_number(F.col(name), sql_type)
            reason = reason.when(
                F.col(name).isNotNull() & numeric_cols[name].isNull(), f"bad {name}"
            )
    typed_df = fields_df.withColumns(
        {"reason": F.when(~F.col("is_header"), reason), **numeric_cols}
    )

    status = (
        F.when(F.col("raw_text") == "", EMPTY)
        .when(F.col("is_header"), HEADER)
        .when(F.col("reason").isNotNull(), REJECTED)
        .when(layout.keeps() if layout.keeps else F.lit(True), LOADED)
        .otherwise(FILTERED)
    )
    return typed_df.select(
        *records.columns, status.alias("status"), "reason", *layout.columns
    )


def renumber_records(records: DataFrame) -> DataFrame:
    """Drop empty records and renumber `record_id` from 1 within each file."""
    numbered_df = number_by_id(
        records.filter("raw_text != ''"), ["file_name"], "record_id", "number"
    )
    return numbered_df.selectExpr("file_name", "number AS record_id", "raw_text")


def parse_numbered_records(records: DataFrame, layout: FileLayout) -> DataFrame:
    """Apply `parse_records` to records numbered from 1, renaming `record_id` to `record_no`.

    `raw_text` is retained only for records that are not loaded.
    """
    parsed_df = parse_records(records, layout).withColumnRenamed(
        "record_id", "record_no"
    )
    return parsed_df.withColumn(
        "raw_text", F.when(F.col("status") != LOADED, F.col("raw_text"))
    )


def _with_field_indices(records: DataFrame, layout: FileLayout) -> DataFrame:
    """Add `is_header`, `n_fields` and each column's field index `<name>_at` (-1 if missing)."""
    if not layout.has_header:
        index_cols = {
            f"{name}_at": F.lit(index) for index, name in enumerate(layout.columns)
        }
        constant_cols = {"is_header": F.lit(False), "n_fields": F.lit(len(index_cols))}
        return records.withColumns({**constant_cols, **index_cols})

    records_by_file = records.filter("raw_text != ''").groupBy("file_name")
    first_records_df = records_by_file.agg(
        F.min(F.struct("record_id", "raw_text")).alias("first")
    )
    header_fields = F.transform(
        split_fields(F.col("first.raw_text"), layout.separator), unquote
    )
    headers_df = first_records_df.withColumn("names", header_fields).selectExpr(
        "file_name",
        "first.record_id AS header_id",
        "size(names) AS n_fields",
        *[
            f"int(array_position(names, '{HEADER_NAMES[c]}')) - 1 AS {c}_at"
            for c in layout.columns
        ],
    )
    joined_df = LookupTable(headers_df, ["file_name"]).join(
        records, "left", spread_by=["record_id"]
    )
    return joined_df.withColumn("is_header", F.expr("record_id <=> header_id"))
