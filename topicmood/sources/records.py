"""Read folders of delimited files as ordered records, splitting large files across tasks.

Quoted fields may contain line breaks, and in multiline mode Spark's CSV reader uses one task per
file. This module instead reads files as chunks of plain lines. Each chunk is summarized within its
input partition, and record boundaries and IDs are derived from the summaries alone. Text is only
shuffled for records that cross a chunk boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicmood.functions.fields import (
    closing_quote_ends_field,
    has_closing_quote,
    ends_inside_quotes,
)
from topicmood.kernels import lines as kernels
from topicmood.operators.lookup import LookupTable
from topicmood.runtime import checkpoint, union_all
from topicmood.sources.files import HadoopFolder

_CHUNK_KEYS = ["path", "offset", "number"]
_CHUNK_SCHEMA = (
    "path string, offset bigint, number int, lines array<string>, quoting binary, "
    "closes_well boolean, ends_open array<bigint>, n_records array<bigint>"
)
_SPANS_SCHEMA = "array<struct<first: int, last: int, started: int, is_whole: boolean>>"


def read_records(spark: SparkSession, folder: str, separator: str) -> DataFrame:
    """Read non-empty records from a folder of UTF-8 files as `file_name`, `record_id`, `raw_text`.

    `record_id` is the record's 1-based position in its file. Records end in LF or CRLF and can be
    any size that fits in a Spark row. An opening quote with no closing quote at the end of a field
    is treated as unmatched, and its record ends at the end of that line.

    `file_name` is the path relative to the folder. A file that Spark wrote as part files can be
    supplied as a `file_name=NAME` subfolder, whose parts are read in name order. Spark skips names
    starting with a dot or an underscore, so these raise `ValueError`, except for its marker files.
    """
    input_folder = HadoopFolder(spark, folder)
    if hidden_files := input_folder.hidden_from_spark():
        raise ValueError(
            f"Spark would skip these; rename them or move them out: {hidden_files}"
        )
    lines_df = _read_lines(spark, folder, separator)
    chunks_df = checkpoint(lines_df.mapInArrow(kernels.to_chunks, _CHUNK_SCHEMA))
    summaries_df = chunks_df.drop("lines", "quoting").withColumn(
        "file_name", _extract_file_name(input_folder.depth())
    )
    boundaries = LookupTable(
        _resolve_chunk_boundaries(summaries_df), _CHUNK_KEYS, n_crossings=F.sum("end")
    )
    resolved_df = boundaries.join(chunks_df.select(*_CHUNK_KEYS, "lines", "quoting"))

    records_df = _build_record_fragments(resolved_df).filter("is_whole")
    if boundaries.measures["n_crossings"]:
        records_df = union_all([records_df, _merge_cross_chunk_records(resolved_df)])
    strip_cr_sql = (
        "if(endswith(raw_text, '\\r'), left(raw_text, length(raw_text) - 1), raw_text)"
    )
    return records_df.selectExpr(
        "file_name", "record_id", f"{strip_cr_sql} AS raw_text"
    )


def _build_record_fragments(chunks_df: DataFrame) -> DataFrame:
    """Concatenate each chunk's lines into records. `is_whole` is false for cross-chunk records.

    One batch of chunks may hold all of a task's text, so only the line flags are sent to Python.
    """
    spans = F.arrow_udf(kernels.to_spans, _SPANS_SCHEMA)(
        "quoting", "start", "gets_closed"
    )
    # Inside a lambda, `slice` would copy all of the chunk's lines for every record.
    concat_sql = (
        "array_join(transform(sequence(span.first, span.last), n -> lines[n]), '\\n')"
    )
    text_sql = (
        f"if(span.first = span.last, lines[span.first], {concat_sql}) AS raw_text"
    )
    fragment_sql = f"struct(records_before + span.started AS record_id, {text_sql}, span.is_whole AS is_whole)"
    explode_sql = f"inline(transform(spans, span -> {fragment_sql}))"
    return chunks_df.withColumn("spans", spans).selectExpr(
        "file_name", "chunk_no", explode_sql
    )


def _merge_cross_chunk_records(chunks_df: DataFrame) -> DataFrame:
    """Reassemble records that span multiple chunks from their fragments."""
    fragments_df = _build_record_fragments(chunks_df.filter("start = 1 OR end = 1"))
    by_record = fragments_df.filter("NOT is_whole").groupBy("file_name", "record_id")
    sorted_text_sql = "sort_array(collect_list((chunk_no, raw_text))).raw_text"
    return by_record.agg(F.expr(f"array_join({sorted_text_sql}, '\\n') AS raw_text"))


def _read_lines(spark: SparkSession, folder: str, separator: str) -> DataFrame:
    line = F.col("value")
    flag_conditions = {
        kernels.OPENS_QUOTE: ends_inside_quotes(line, separator),
        kernels.QUOTE_STAYS_OPEN: ends_inside_quotes(
            F.concat(F.lit('"'), line), separator
        ),
        kernels.CLOSES_QUOTE: has_closing_quote(line),
        kernels.CLOSES_FIELD: closing_quote_ends_field(line, separator),
    }
    quote_flags = sum(
        condition.cast("int") * flag for flag, condition in flag_conditions.items()
    )
    quote_flags = F.when(line.contains('"'), quote_flags).otherwise(
        kernels.QUOTE_STAYS_OPEN
    )
    return spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("offset"),
        quote_flags.cast("byte").alias("quoting"),
        line,
    )


def _extract_file_name(depth: int) -> Column:
    """Extract the file name from the `path` URI, relative to a folder `depth` levels deep."""
    encoded_path = F.regexp_replace("path", f"^[^/]*(//[^/]*)?/([^/]+/){{{depth}}}", "")
    relative_path = _decode_uri_path(encoded_path)
    partition_value = F.regexp_extract(relative_path, "^file_name=([^/]+)/", 1)
    return F.when(partition_value == "", relative_path).otherwise(
        _decode_uri_path(partition_value)
    )


def _decode_uri_path(encoded_path: Column) -> Column:
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def _resolve_chunk_boundaries(summaries_df: DataFrame) -> DataFrame:
    """Compute each chunk's record offset and whether a quote is open at its `start` and `end`."""
    file_window = Window.partitionBy("file_name").orderBy(_CHUNK_KEYS)
    reverse_window = Window.partitionBy("file_name").orderBy(
        [F.desc(name) for name in _CHUNK_KEYS]
    )
    lookahead_window = reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    next_close_is_valid = F.last("closes_well", True).over(lookahead_window)
    chunks_df = summaries_df.withColumn(
        "gets_closed", F.coalesce(next_close_is_valid, F.lit(False))
    )

    # Like a line, a chunk preserves the quote state, toggles it, or resets it to a fixed value.
    end_if_closed, end_if_open = (
        F.expr(f"ends_open[{offset} + int(gets_closed)]") for offset in (0, 2)
    )
    chunks_df = chunks_df.withColumn(
        "flips", F.count_if(end_if_closed > end_if_open).over(file_window)
    )
    last_reset = F.last(
        F.when(end_if_closed == end_if_open, end_if_closed + F.col("flips")), True
    ).over(file_window)
    chunks_df = chunks_df.withColumn(
        "end", (F.zeroifnull(last_reset) + F.col("flips")) % 2
    )
    chunks_df = chunks_df.withColumn("start", F.lag("end", 1, 0).over(file_window))
    n_records = F.expr("n_records[int(2 * start) + int(gets_closed)]")
    return chunks_df.select(
        *(*_CHUNK_KEYS, "file_name", "start", "end", "gets_closed"),
        (F.sum(n_records).over(file_window) - n_records).alias("records_before"),
        F.row_number().over(file_window).alias("chunk_no"),
    )
