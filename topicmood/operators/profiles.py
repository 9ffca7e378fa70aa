"""Topic profiles: the category words that occur in a topic's training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmood.functions.text import clean_categories, words
from topicmood.operators.lookup import LookupTable
from topicmood.runtime import checkpoint, checkpoint_with_metrics, union_all

# Maximum total word count at which all profiles still fit in a single task.
MAX_TOTAL_WORDS = 2**20
# Above that total, only profiles with at most this many words are packed into a single row.
MAX_PACKED_WORDS = 2**12


def category_words(messages: DataFrame) -> DataFrame:
    """Count the rows that contain each category `word`, per `topic`."""
    category_counts = messages.groupBy("topic", "categories").agg(
        F.count("*").alias("n_rows")
    )
    distinct_words = F.array_distinct(words(clean_categories(F.col("categories"))))
    exploded = category_counts.select(
        "topic", "n_rows", F.explode(distinct_words).alias("word")
    )
    return exploded.groupBy("topic", "word").agg(F.sum("n_rows").alias("n_rows"))


class TopicProfiles:
    """The profiles of all topics, stored as two tables of `topic` and space-separated `words`.

    `packed` has one row per topic and is cheap to replicate to many tasks. Topics with too many
    words to pack are in `loose`, one word per row; it is None if there are no such topics.
    """

    def __init__(self, messages: DataFrame) -> None:
        topic_words = category_words(messages).selectExpr("topic", "word AS words")
        topic_words, metrics = checkpoint_with_metrics(
            topic_words, n_words=F.count("*")
        )
        self.loose: DataFrame | None = None
        if metrics["n_words"] <= MAX_TOTAL_WORDS:
            self.packed = _concat_words_by_topic(topic_words)
            return
        word_counts = topic_words.groupBy("topic").count()
        oversized = LookupTable(
            word_counts.filter(F.col("count") > MAX_PACKED_WORDS), ["topic"]
        )
        self.packed = checkpoint(
            _concat_words_by_topic(
                oversized.join(topic_words, "left_anti", spread_by=["words"])
            )
        )
        if oversized.n_rows:
            self.loose = oversized.join(topic_words, "left_semi", spread_by=["words"])

    def words_of(self, rows: DataFrame) -> DataFrame:
        """Explode each row into one row per `word` of its topic. Expects few rows per topic."""
        tables = [self.packed] if self.loose is None else [self.packed, self.loose]
        joined = LookupTable(rows, ["topic"]).join(
            union_all(tables), spread_by=["words"]
        )
        return joined.selectExpr(
            "* EXCEPT (words)", "explode(split(words, ' ')) AS word"
        )


def _concat_words_by_topic(topic_words: DataFrame) -> DataFrame:
    return topic_words.groupBy("topic").agg(
        F.array_join(F.collect_list("words"), " ").alias("words")
    )
