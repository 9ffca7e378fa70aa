"""Synthetic documents for the corpus tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "shard",
        "block",
        "words",
        "size",
        "rank",
        "identity",
        "copies",
        "digest",
        "group",
        "side",
    ),
    *(
        "text_id",
        "version",
        "document",
        "others",
        "spans",
        "kept",
        "score",
        "n_tokens",
        "label",
    ),
)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "one"),
    (9005, "Ünï cödé ΟΔΟΣ 漢字 かな 😀 nul\x00byte"),
    (9006, "a row that comes twice"),
    (9006, "a row that comes twice"),
    (None, "a row without any id"),
]


def make_random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_sentences(seed: int, count: int) -> str:
    """Generate pseudo-English sentences with capitalisation, stop words and full stops."""
    rng = random.Random(seed)

    def make_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(["the", "of", "and", "to", "in", "is"])
        return "".join(
            rng.choices(["ka", "lo", "mir", "ten", "su", "vo", "pra", "il"], k=3)
        )

    lines = [
        " ".join(make_word() for _ in range(rng.randint(8, 15))) for _ in range(count)
    ]
    return "\n".join(f"{line.capitalize()}." for line in lines)


def make_low_quality_text(seed: int) -> str:
    """Generate all-caps, symbol-heavy, list-like or repetitive text, depending on the seed."""
    words = make_sentences(seed, 6).split()
    return [
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}###" for word in words),
        " | ".join(word for word in words if len(word) > 4) + " |",
        " ".join(word for word in words[:4] for _ in range(20)),
    ][seed % 4]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(
    spark: SparkSession, rows: list, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with extra columns whose names conflict with the operators' internal columns."""
    return spark.createDataFrame(rows, schema).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )
