"""Read whitespace-separated stop words from a text file or a table of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmood.sources.tables import read_table

# The list is embedded in query plans and stored models, so it must stay small.
MAX_STOP_WORDS = 100_000


def extract_distinct_words(lines: DataFrame) -> DataFrame:
    """Return the distinct lowercased words in the `raw_text` column."""
    tokens = F.regexp_extract_all("raw_text", F.lit(r"\S+"), 0)
    return (
        lines.select(F.explode(tokens).alias("word"))
        .selectExpr("lower(word) AS word")
        .distinct()
    )


def read_stop_word_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct words from a UTF-8 text file."""
    return extract_distinct_words(
        spark.read.text(path).withColumnRenamed("value", "raw_text")
    )


def collect_word_list(words: DataFrame) -> tuple[str, ...]:
    """Collect the words to the driver for feature extraction. Raise if there are too many."""
    rows = words.coalesce(1).take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"a stop-word list may hold at most {MAX_STOP_WORDS} words")
    return tuple(sorted(row.word for row in rows))


def read_stop_words(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Read the stop-word list from the `stop_word_lines` table."""
    return collect_word_list(
        extract_distinct_words(read_table(spark, data_dir, "stop_word_lines"))
    )
