"""Validating, filtering and enriching message tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmood.functions.text import clean, clean_categories, clean_concepts
from topicmood.operators.lookup import LookupTable
from topicmood.scales import MIN_TOPIC_ROWS, SentimentScale

# Input columns for feature extraction: the message text, alone or with an annotation appended.
BLOCKS = ("text", "text_cat", "text_con")
RAW_COLUMNS = ("text", "categories", "concepts")

# The placeholder text of a deleted message, and the `polarity` value of a neutral one.
UNAVAILABLE_TEXT = "Not Available"
NEUTRAL_LABEL = "neutral"


def enrich(messages: DataFrame) -> DataFrame:
    """Clean `text`, `categories` and `concepts`, and add `text_cat` and `text_con`."""
    cleaned = messages.withColumns(
        {
            "text": clean(F.col("text")),
            "categories": clean_categories(F.col("categories")),
            "concepts": clean_concepts(F.col("concepts")),
        }
    )
    return cleaned.withColumns(
        {
            "text_cat": F.concat_ws(" ", "text", "categories"),
            "text_con": F.concat_ws(" ", "text", "concepts"),
        }
    )


def to_documents(messages: DataFrame, blocks: Sequence[str] = BLOCKS) -> DataFrame:
    """Replace the raw text and annotations with the cleaned `blocks`."""
    passthrough_columns = [name for name in messages.columns if name not in RAW_COLUMNS]
    return enrich(messages).select(*passthrough_columns, *blocks)


def rejection_reason(scale: SentimentScale, require_topic: bool = True) -> Column:
    """Return the reason a labelled row is invalid, or null if it is valid.

    Rows borrowed as extra training data do not require a topic.
    """
    return (
        F.when(F.lit(require_topic) & F.col("topic").isNull(), "null topic")
        .when(F.col("label").isNull(), "null label")
        .when(~scale.holds(), "label off the scale")
    )


def filter_valid_rows(messages: DataFrame, scale: SentimentScale) -> DataFrame:
    """Return the rows with a non-null topic and a valid label for the scale."""
    return filter_on_scale(messages, scale).filter(F.col("topic").isNotNull())


def filter_invalid_rows(
    messages: DataFrame, scale: SentimentScale, require_topic: bool = True
) -> DataFrame:
    """Return the rows that `filter_valid_rows` drops, with a `reason` column."""
    with_reason = messages.withColumn("reason", rejection_reason(scale, require_topic))
    return with_reason.filter(F.col("reason").isNotNull())


def filter_on_scale(messages: DataFrame, scale: SentimentScale) -> DataFrame:
    """Keep the rows with a valid label for the scale, and cast the label to an integer."""
    valid = messages.filter(F.col("label").isin(*scale.labels))
    return valid.withColumn("label", F.col("label").try_cast("int"))


def shift_labels(messages: DataFrame, scale: SentimentScale) -> DataFrame:
    """Shift the labels to be zero-based, as the classifiers expect."""
    return messages.withColumn("label", F.col("label") + scale.shift)


def labelled_rows(messages: DataFrame, scale: SentimentScale) -> DataFrame:
    """Return the valid rows with zero-based labels and only the columns that models need."""
    rows = shift_labels(filter_valid_rows(messages, scale), scale)
    return rows.select("row_id", "topic", "label", *RAW_COLUMNS)


def has_finite_label() -> Column:
    """Return false for null, NaN and infinite labels. Spark orders NaN above infinity."""
    return F.coalesce(F.abs("label") < float("inf"), F.lit(False))


def is_polar() -> Column:
    """Return false for deleted or neutral messages. A null text or polarity does not exclude a row."""
    return ~F.col("text").eqNullSafe(UNAVAILABLE_TEXT) & ~F.col("polarity").eqNullSafe(
        NEUTRAL_LABEL
    )


def in_frequent_topics(
    messages: DataFrame, min_rows: int = MIN_TOPIC_ROWS
) -> DataFrame:
    """Filter to topics with at least `min_rows` rows, and add the topic's row count as `n_own`."""
    topic_counts = messages.groupBy("topic").agg(F.count("*").alias("n_own"))
    frequent_topics = LookupTable(
        topic_counts.filter(F.col("n_own") >= min_rows), ["topic"]
    )
    return frequent_topics.join(messages, spread_by=["row_id"])
