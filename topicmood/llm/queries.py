"""Queries that run each operator on a full table in a data directory with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmood.llm import bpe
from topicmood.llm.collocations import Collocations
from topicmood.llm.fill_in_middle import FillInMiddle
from topicmood.llm.language_model import TrigramModel
from topicmood.llm.mentions import PII_KINDS, SECRET
from topicmood.llm.mixing import CorpusMix
from topicmood.llm.near_duplicates import NearDuplicateDetector
from topicmood.llm.personal_data import DISCOVERED_KIND, PiiExtractor
from topicmood.llm.pivot_index import deduplicate_embeddings
from topicmood.llm.quality_neighbours import NeighbourClassifier
from topicmood.llm.quality_rules import score_quality
from topicmood.llm.sharding import assign_shards
from topicmood.llm.substrings import remove_repeated_passages

TOKENIZER_FILE = "word_bpe_49k.json"

# Weights are assigned round-robin to sources sorted by name. The word budget that they divide is
# MIX_SHARE times the total word count.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_COPIES = 2

LISTED_PHRASES = 2000
N_SHARDS = 40


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )


def read_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load the production tokenizer vocabulary from `folder`, defaulting to `$TOKENIZER_DIR`."""
    return bpe.Vocabulary.read(
        Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def sample_standard_mix(mix: CorpusMix) -> DataFrame:
    return mix.draw(mix.cyclic_weights(SOURCE_WEIGHTS), MIX_SHARE, MAX_COPIES)


def is_held_out(folds: int) -> Column:
    """Flag about one in `folds` documents as held out, by CRC32 of `doc_id`. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(1)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained with a 20% holdout."""
    documents = read_table(spark, data_dir, "documents")
    model, scores = TrigramModel.fit_and_score(documents, is_training=~is_held_out(5))
    return scores.selectExpr(
        *("doc_id", "NOT is_training AS held_out", "n_tokens", "n_known"),
        f"{model.lexicon.unigrams.n_tokens}L AS train_tokens",
        *("base_score", "score", "perplexity"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at cosine similarity >= 0.9."""
    return deduplicate_embeddings(read_table(spark, data_dir, "embeddings"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether the rule-based quality filter keeps it."""
    return score_quality(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return each document's word counts and text digest."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, counts by kind, and a digest of spans of known kinds."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def count_spans_sql(kind: str) -> str:
        return f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"

    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    known_spans_sql = format_spans_sql(f"filter(spans, s -> s.kind IN {PII_KINDS})")
    return (
        PiiExtractor()
        .annotate(documents)
        .selectExpr(
            "doc_id",
            *map(count_spans_sql, PII_KINDS),
            f"sha2({known_spans_sql}, 256) AS base_sha256",
            f"{format_spans_sql('spans')} AS spans",
            *map(count_spans_sql, (SECRET, DISCOVERED_KIND)),
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return (
        NearDuplicateDetector()
        .groups(read_table(spark, data_dir, "documents"))
        .drop("n_rows")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from a k-NN model trained with a one-third holdout."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_quality_labels(spark, data_dir).filter(~is_held_out(3))
    scored = NeighbourClassifier.fit(documents, labels).score(documents)
    return scored.select(
        "doc_id", is_held_out(3).alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, and its source's target."""
    sampled = sample_standard_mix(CorpusMix(read_table(spark, data_dir, "documents")))
    return sampled.drop("rank", "identity")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(documents, read_vocabulary(), readable=False).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-scoring collocations per language.

    `a` is the phrase count, `l` and `r` are the counts of its left and right parts, and `n` is the
    language's total word count.
    """
    top_phrases = Collocations().best(
        read_table(spark, data_dir, "documents"), LISTED_PHRASES
    )
    return top_phrases.selectExpr(
        *(
            "lang",
            "rank",
            "phrase",
            "count AS a",
            "left_count AS l",
            "right_count AS r",
        ),
        *("lang_words AS n", "score"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot.

    Shards are balanced by byte size with no resharding to a larger count, so `grown_shard` is null.
    """
    documents = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "crc32(coalesce(text, '')) AS text_crc32"
    )
    return assign_shards(documents, N_SHARDS, keep_text=False).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle splits, format, and output and restored digests."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    infilling = FillInMiddle()
    return infilling.restore(infilling.transform(documents)).selectExpr(
        *("doc_id", "n_tokens AS n", "form", "prefix_chars", "middle_chars"),
        "sha2(output, 256) AS output_sha256",
        "sha2(restored, 256) AS restored_sha256",
    )
