"""A message table partitioned so that a single topic can be read without a full scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmood.sources.store import StoredTable

NUM_BUCKETS = 16


class TopicStore:
    """Stores rows partitioned by topic hash, sorted by topic and `row_id` within each partition.

    A fetch lists one partition and uses Parquet statistics to skip other topics' row groups. Topic
    names never appear in paths, so any name is safe, and a large topic spans multiple files.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path, partition_by=["topic_bucket"])

    def replace(self, messages_df: DataFrame) -> TopicStore:
        sort_keys = ["topic_bucket", "topic", "row_id"]
        bucketed_df = messages_df.withColumn(
            "topic_bucket", _compute_bucket(F.col("topic"))
        )
        self._table.replace(
            bucketed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        )
        return self

    def fetch(self, topic: str | None) -> DataFrame:
        """Return the rows whose topic matches exactly. `None` matches no rows."""
        topic_literal = F.lit(topic).cast("string")
        bucket_df = self._table.read().filter(
            F.col("topic_bucket") == _compute_bucket(topic_literal)
        )
        return bucket_df.filter(F.col("topic") == topic_literal).drop("topic_bucket")


def _compute_bucket(topic: Column) -> Column:
    return F.pmod(F.hash(topic), F.lit(NUM_BUCKETS))
