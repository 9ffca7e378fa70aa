"""Convert raw documents to token IDs for training: filter, deduplicate, redact, mix and encode.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. All
stages except the last return the columns of `documents`.

Every stage accepts nulls in any column, processes texts of any length without truncation, passes
extra columns through regardless of their names, and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmood.llm import bpe
from topicmood.llm.mixing import CorpusMix
from topicmood.llm.near_duplicates import NearDuplicateDetector
from topicmood.llm.personal_data import PiiExtractor
from topicmood.llm.quality_neighbours import NeighbourClassifier
from topicmood.llm.queries import (
    sample_standard_mix,
    read_quality_labels,
    read_table,
    read_vocabulary,
)
from topicmood.runtime import ScratchSpace, stash


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier.

    Null text is treated as empty, duplicate rows get the same result, and a score of exactly 0.5
    passes.
    """
    classifier = NeighbourClassifier.fit(docs, read_quality_labels(spark, sf_dir))
    return classifier.keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest `doc_id` in each near-duplicate cluster.

    Identical rows are deduplicated. All texts without words, including nulls, form one cluster.
    """
    return NearDuplicateDetector().drop(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars`.

    All rows are preserved, including duplicates. Null and empty texts are unchanged.
    """
    return (
        PiiExtractor().redact(docs).withColumn("n_chars", F.length("text").cast("long"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target weight.

    Texts without words are dropped. A null source is treated like any other source, duplicate rows
    are sampled together, and ties are broken by row hash.
    """
    mix = CorpusMix(docs)
    return mix.apply(sample_standard_mix(mix))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its `token_ids` and a SHA-256 digest of the decoded tokens.

    All rows are preserved, and null text yields no tokens. Existing `token_ids`, `n_tokens` and
    `decoded_sha256` columns are overwritten, and an existing `decoded` column is dropped.
    """
    tokens_df = bpe.round_trip(docs, read_vocabulary(), readable=False)
    return tokens_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


STAGES = [
    ("quality_classifier", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for stage_index, (_, stage) in enumerate(upstream_stages):
            previous_docs, docs = docs, scratch.stash(stage(spark, docs, sf_dir))
            if stage_index:
                scratch.release(previous_docs)
        return stash(final_stage(spark, docs, sf_dir))
