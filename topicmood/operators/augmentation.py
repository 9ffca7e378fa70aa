"""Keyword augmentation: generate one variant of a message for each subset of its keywords."""

from __future__ import annotations

from itertools import accumulate
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmood.functions.text import clean
from topicmood.operators.features import (
    IS_DOCUMENT_COUNT,
    FeatureConfig,
    term_occurrences,
)
from topicmood.runtime import union_all

# n words have 2^n - 1 non-empty subsets. Rows over this limit are quarantined, never truncated.
MAX_KEY_WORDS = 16


def with_key_words(phrases: DataFrame) -> DataFrame:
    """Split `key_phrases` on commas and whitespace, adding `words` and its size `n_words`."""
    words = F.regexp_extract_all(
        F.coalesce("key_phrases", F.lit("")), F.lit(r"[^,\s]+"), 0
    )
    return phrases.withColumn("words", words).withColumn("n_words", F.size("words"))


def rows_over_word_limit(df: DataFrame) -> DataFrame:
    """Return the rows that have too many keywords to expand, with a `reason` column."""
    reason = F.lit(f"more than {MAX_KEY_WORDS} key words")
    return df.filter(F.col("n_words") > MAX_KEY_WORDS).withColumn("reason", reason)


def explode_subsets(df: DataFrame) -> DataFrame:
    """Explode `words` into its non-empty subsets, adding `subset_no` and `subset_size`.

    Subsets are numbered from 1, by size and then lexicographically by word position. Each subset
    is a bitmask whose highest bit is the first word, and its number is computed from that mask.
    """
    eligible = df.filter(F.col("n_words").between(1, MAX_KEY_WORDS))
    masks = eligible.withColumn(
        "mask", F.expr("explode(sequence(1, shiftleft(1, n_words) - 1))")
    )
    subset = F.expr("filter(words, (word, at) -> bit_get(mask, n_words - 1 - at) = 1)")
    columns = {
        "subset_no": _subset_no(),
        "subset_size": F.bit_count("mask"),
        "words": subset,
    }
    return masks.withColumns(columns).drop("mask")


def generate_variants(messages: DataFrame) -> DataFrame:
    """Return one row per subset of `words`, with `variant_no` and `variant`.

    `variant` is the cleaned `text` followed by the cleaned subset. No cleaning rule spans a space,
    so the text and each word are cleaned once rather than once per subset.
    """
    cleaned = {"text": clean(F.col("text")), "words": F.transform("words", clean)}
    variant = F.expr("array_join(array_remove(array_prepend(words, text), ''), ' ')")
    expanded = explode_subsets(messages.withColumns(cleaned)).withColumn(
        "variant", variant
    )
    return expanded.withColumnRenamed("subset_no", "variant_no").drop("subset_size")


def variant_count() -> Column:
    """Return the number of variants for a row, computed from `n_words`."""
    return F.expr(f"if(n_words <= {MAX_KEY_WORDS}, shiftleft(1L, n_words) - 1, 0)")


def augmented_occurrences(documents: DataFrame, features: FeatureConfig) -> DataFrame:
    """Return the `term_occurrences` of a cleaned `text` and its `words`, with training weights.

    `plain` is the weight for the text alone, and `augmented` for the text plus its variants.
    Variants are counted without being materialized: each contains the text, and any given keyword
    appears in half of all subsets. Keywords never have `is_last` set, so they do not affect
    document frequency.
    """
    cleaned = documents.withColumns(
        {"words": F.transform("words", clean), "n_variants": variant_count()}
    )
    # A variant is the empty token only if its text and all its keywords are empty after cleaning.
    n_blank = "shiftleft(1L, n_words - size(array_remove(words, '')))"
    texts = cleaned.withColumns(
        {
            "plain": F.lit(1),
            "copies": F.expr(
                f"if(text = '' AND n_variants > 0, {n_blank}, n_variants + 1)"
            ),
        }
    )
    key_words = cleaned.filter("n_variants > 0").withColumns(
        {
            "text": F.expr("array_join(array_remove(words, ''), ' ')"),
            "plain": F.lit(0),
            "copies": F.expr("(n_variants + 1) div 2"),
        }
    )
    occurrences = term_occurrences(
        union_all([texts, key_words.filter("text != ''")]), features
    )
    augmented = F.expr(f"if({IS_DOCUMENT_COUNT}, plain * (n_variants + 1), copies)")
    return occurrences.withColumns(
        {"augmented": augmented, "is_last": F.expr("is_last AND plain = 1")}
    )


def _subset_no() -> Column:
    """Rank a subset: count subsets up to its size, minus smaller same-size masks (ranked later)."""
    sizes = range(MAX_KEY_WORDS + 1)

    def array_lookup(values: list[int], index_expr: str) -> str:
        return f"array({', '.join(map(str, values))})[{index_expr}]"

    cumulative_counts = [
        total - 1 for n in sizes for total in accumulate(comb(n, k) for k in sizes)
    ]
    smaller_mask_counts = [
        f"bit_get(mask, {bit}) * "
        + array_lookup(
            [comb(bit, k) for k in sizes], f"bit_count(mask & {2 ** (bit + 1) - 1})"
        )
        for bit in range(MAX_KEY_WORDS)
    ]
    max_rank = array_lookup(
        cumulative_counts, f"n_words * {len(sizes)} + bit_count(mask)"
    )
    return F.expr(f"{max_rank} - ({' + '.join(smaller_mask_counts)})")
