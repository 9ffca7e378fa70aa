"""Input table schemas and readers. Table NAME is stored at `<folder>/NAME.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicmood.scales import SentimentScale

_ANNOTATED_TEXT_SCHEMA = "text string, categories string, concepts string"
_LABELLED_SCHEMA_TEMPLATE = f"row_id bigint, message_id bigint, topic string, label {{}}, {_ANNOTATED_TEXT_SCHEMA}"

SCHEMAS = {
    "binary_train": _LABELLED_SCHEMA_TEMPLATE.format("int"),
    "binary_pool": _LABELLED_SCHEMA_TEMPLATE.format("double"),
    "ordinal_train": _LABELLED_SCHEMA_TEMPLATE.format("int"),
    "ordinal_pool": _LABELLED_SCHEMA_TEMPLATE.format("int"),
    "polar_messages": (
        "row_id bigint, message_id bigint, topic string, polarity string, text string"
    ),
    "message_phrases": "row_id bigint, key_phrases string",
    "message_feed": (
        "delivery_id bigint, message_id bigint, topic string, "
        f"posted_at timestamp_ntz, received_at timestamp_ntz, {_ANNOTATED_TEXT_SCHEMA}"
    ),
    "file_records": "record_id bigint, file_name string, layout string, raw_text string",
    "ordinal_file_records": "record_id bigint, file_name string, role string, raw_text string",
    "stop_word_lines": "line_no bigint, raw_text string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table using its schema from `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_train(spark: SparkSession, data_dir: str, scale: SentimentScale) -> DataFrame:
    """Read the labelled training rows for the given scale."""
    return read_table(spark, data_dir, f"{scale.name}_train")


def read_pool(spark: SparkSession, data_dir: str, scale: SentimentScale) -> DataFrame:
    """Read the shared pool of labelled rows that can augment any topic's training data."""
    return read_table(spark, data_dir, f"{scale.name}_pool")
