"""Small sample tables for the tests. All messages are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicmood.scales import BINARY, ORDINAL, SentimentScale
from topicmood.sources.tables import SCHEMAS

STOP_WORDS = ("and", "the")
EDGE_CASE_TEXTS = (
    None,
    "",
    "123 :)",
    "the and",
    "Not Available",
    "good " * 300,
    "a\tb\nc é 😀",
)
EDGE_CASE_CATEGORIES = (None, "", ";;/", "News;Weather", "/İstanbul/sports")

_SENTIMENT_WORDS = ("awful", "poor", "plain", "good", "superb")
_WORDS = (
    "the",
    "and",
    "game",
    "film",
    "rain",
    "city",
    "team",
    "song",
    "@fan",
    "http://x.example",
)
_CATEGORIES = (
    "sports news art film music food travel law science health cars pets and".split()
)


def messages(
    topic_sizes: dict[str | None, int], scale: SentimentScale, seed: int = 0
) -> list[dict]:
    """Generate shuffled rows whose text correlates with the label. About 10% are edge cases."""
    rng = random.Random(seed)
    topics = [topic for topic, size in topic_sizes.items() for _ in range(size)]
    categories_by_topic = {topic: rng.sample(_CATEGORIES, 9) for topic in topic_sizes}
    rng.shuffle(topics)
    rows = []
    for i, topic in enumerate(topics):
        label_index = rng.randrange(scale.size)
        sentiment_word = (
            _SENTIMENT_WORDS[label_index * 4 // (scale.size - 1)]
            if rng.random() < 0.7
            else rng.choice(_SENTIMENT_WORDS)
        )
        words = [sentiment_word] * rng.randint(1, 3) + rng.choices(
            _WORDS, k=rng.randint(1, 6)
        )
        category_path = "/" + "/".join(
            rng.choices(categories_by_topic[topic], k=rng.randint(1, 9))
        )
        is_edge_case = rng.random() < 0.1
        rows.append(
            {
                "row_id": 3 * i - 40,
                "message_id": rng.randrange(1000),
                "topic": topic,
                "label": scale.labels[label_index],
                "text": (
                    rng.choice(EDGE_CASE_TEXTS)
                    if is_edge_case
                    else " ".join(words).title()
                ),
                "categories": (
                    rng.choice(EDGE_CASE_CATEGORIES) if is_edge_case else category_path
                ),
                "concepts": rng.choice(
                    [None, "Road Running;Boston 2014", sentiment_word, "Jazz"]
                ),
            }
        )
    return rows


def feed(topics: Sequence[str | None], rows_per_topic: int) -> list[dict]:
    """Generate three days of deliveries, including duplicate rows and redelivered messages."""
    start, rows = datetime(2024, 3, 4), []
    for i, row in enumerate(
        messages({topic: rows_per_topic for topic in topics}, BINARY, seed=5)
    ):
        posted_at = start + timedelta(hours=6 * (i % 12))
        timestamps = {
            "posted_at": posted_at if i % 9 else None,
            "received_at": posted_at,
        }
        rows.append(
            {**row, **timestamps, "delivery_id": i, "message_id": i % 7 or None}
        )
    return rows + rows[::5]


def make_standard_tables() -> dict[str, list[dict]]:
    """Build input tables covering large, minimum-size, undersized, empty-string and null topics."""
    train_sizes = {"big": 120, "Big ": 21, "": 30, "café/#1": 45, "small": 20, None: 5}
    pool_sizes = {"big": 40, "other": 150, None: 10}
    invalid_label_rows = [
        {"row_id": 10**15, "topic": "big"},
        {"row_id": 10**16, "topic": "big", "label": 7},
    ]
    return {
        "binary_train": messages(train_sizes, BINARY, seed=1) + invalid_label_rows,
        "binary_pool": messages(pool_sizes, BINARY, seed=2)
        + [{"row_id": -99, "label": float("nan")}],
        "ordinal_train": messages(train_sizes, ORDINAL, seed=3) + invalid_label_rows,
        "ordinal_pool": messages(pool_sizes, ORDINAL, seed=4) + invalid_label_rows,
        "message_feed": feed(["big", "", "unknown", None], 15),
        "stop_word_lines": [{"line_no": 1, "raw_text": " The\tand\r"}],
    }


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Missing columns are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
