"""Validate, clean, filter and profile the message tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmood.functions.text import clean
from topicmood.operators.messages import (
    RAW_COLUMNS,
    enrich,
    has_finite_label,
    in_frequent_topics,
    is_polar,
    filter_invalid_rows,
    filter_valid_rows,
)
from topicmood.operators.ordering import number_by_id, number_rows
from topicmood.runtime import (
    run_concurrently,
    make_scratch_path,
    repartition_small_scan,
    union_all,
)
from topicmood.scales import MIN_TOPIC_ROWS, ORDINAL, SCALES, SentimentScale
from topicmood.sources.stop_words import extract_distinct_words
from topicmood.sources.store import save
from topicmood.sources.tables import read_table, read_train
from topicmood.sources.topic_store import TopicStore


def load_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct lowercased stop words. For a text file, use `read_stop_word_file`."""
    return extract_distinct_words(read_table(spark, data_dir, "stop_word_lines"))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the ordinal training texts and strip mentions, URLs and non-letter characters."""
    texts = repartition_small_scan(
        read_table(spark, data_dir, "ordinal_train").select("row_id", "text")
    )
    return texts.select("row_id", clean(F.col("text")).alias("cleaned"))


def enrich_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ordinal pool row's cleaned text and annotations, separately and concatenated."""
    pool = read_table(spark, data_dir, "ordinal_pool")
    return enrich(repartition_small_scan(pool.select("row_id", *RAW_COLUMNS)))


def filter_polar_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polarity-labelled messages that are neither deleted nor neutral."""
    return read_table(spark, data_dir, "polar_messages").filter(is_polar())


def frequent_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the valid training rows of both scales for topics with enough rows to model.

    Rows with a null topic or an invalid label are written to `quarantine` with a rejection reason.
    """
    output_dir = output_dir or make_scratch_path(spark, "frequent-topics")
    train_by_scale = {
        scale: read_train(spark, data_dir, scale).withColumn("task", F.lit(scale.name))
        for scale in SCALES
    }
    rejected_df = union_all(
        filter_invalid_rows(df, scale) for scale, df in train_by_scale.items()
    )
    _, *frequent_dfs = run_concurrently(
        spark,
        partial(save, rejected_df, f"{output_dir}/quarantine"),
        *[
            partial(in_frequent_topics, filter_valid_rows(df, scale))
            for scale, df in train_by_scale.items()
        ],
    )
    return union_all(frequent_dfs).select("task", "row_id", "topic", "label", "n_own")


def prepare_pool(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and enrich the binary pool rows that have a finite label, and write them to `pool`.

    The counts of rows read and dropped are written to `report`.
    """
    output_dir = output_dir or make_scratch_path(spark, "prepared-pool")
    pool = read_table(spark, data_dir, "binary_pool")
    report = pool.agg(
        F.count("*").alias("n_read"), F.count_if(~has_finite_label()).alias("n_dropped")
    )
    prepared, _ = run_concurrently(
        spark,
        lambda: save(
            enrich(repartition_small_scan(pool.filter(has_finite_label()))),
            f"{output_dir}/pool",
        ),
        lambda: save(report, f"{output_dir}/report"),
    )
    return prepared


def topic_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ordinal topic's sort position, row counts and whether it is modelled."""
    train = read_train(spark, data_dir, ORDINAL).filter("topic IS NOT NULL")
    topic_counts = train.groupBy("topic").agg(
        F.count("*").alias("n_rows"), F.count_if(ORDINAL.holds()).alias("n_usable")
    )
    numbered = number_rows(topic_counts, [], ["topic"], "topic_no")
    return numbered.selectExpr(
        "topic",
        "topic_no",
        "n_rows",
        "n_usable",
        f"n_usable >= {MIN_TOPIC_ROWS} AS kept",
        f"{numbered.count()}L AS n_topics",
    )


def topic_slice(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Store the ordinal training rows by topic and read one topic back (default: the largest)."""
    output_dir = output_dir or make_scratch_path(spark, "topics")
    train = read_train(spark, data_dir, ORDINAL)
    store = TopicStore(spark, f"{output_dir}/by_topic").replace(train)
    if topic is None:
        topic_counts = train.filter("topic IS NOT NULL").groupBy("topic").count()
        largest = topic_counts.orderBy(F.desc("count"), "topic").first()
        topic = largest.topic if largest else None
    numbered = number_by_id(store.fetch(topic), [], "row_id", "position")
    return numbered.select(
        "row_id", "position", "message_id", "topic", "label", *RAW_COLUMNS
    )


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid rows, missing annotations, duplicates and label conflicts per labelled table."""
    scale_by_table = {
        f"{scale.name}_{role}": scale for scale in SCALES for role in ("train", "pool")
    }
    return union_all(
        profile_messages(read_table(spark, data_dir, name), scale).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, scale in scale_by_table.items()
    )


def profile_messages(messages: DataFrame, scale: SentimentScale) -> DataFrame:
    """Return one row of data quality counts. Messages are keyed by `message_id` and `topic`."""
    count_conditions = {
        "n_rows": F.lit(True),
        "n_null_topic": F.col("topic").isNull(),
        "n_bad_label": ~scale.holds(),
        **{f"n_no_{name}": F.col(name) == "" for name in RAW_COLUMNS},
    }
    valid_label = F.when(scale.holds(), F.col("label"))
    per_message = enrich(repartition_small_scan(messages)).groupBy(
        "message_id", "topic"
    )
    per_message = per_message.agg(
        *[
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ],
        (F.min(valid_label) < F.max(valid_label)).alias("conflicts"),
    )
    has_key = "message_id IS NOT NULL AND topic IS NOT NULL"
    return per_message.selectExpr(
        *[f"coalesce(sum({name}), 0) AS {name}" for name in count_conditions],
        f"count_if({has_key} AND n_rows > 1) AS n_repeated",
        f"count_if({has_key} AND conflicts) AS n_conflicting",
    )
