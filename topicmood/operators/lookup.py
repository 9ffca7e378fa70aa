"""Skew-tolerant joins between a large table and a per-key lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from topicmood.runtime import checkpoint, checkpoint_with_metrics, union_all

BROADCAST_BYTES = 64 * 2**20
# Keys with more rows than this are split across multiple salts.
ROWS_PER_SALT = 250_000
# Caps the broadcast list of hot keys. Any key past the cap has under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
# Sample fraction for hot key detection. It only affects partitioning, never the join result.
HOT_KEY_SAMPLE = 0.01
# Maximum number of 64-bit words in the filter that `bloom_filter_by_id` broadcasts.
FILTER_WORDS = 2**20


class LookupTable:
    """A checkpointed table with a few rows per key, whose size determines the join strategy."""

    def __init__(self, table: DataFrame, on: Sequence[str], **metrics: Column) -> None:
        self.on = list(on)
        self.table, self.measures = checkpoint_with_metrics(
            table,
            n_rows=F.count("*"),
            n_bytes=F.sum(row_bytes(table.schema)),
            **metrics,
        )
        self.n_rows = self.measures["n_rows"]
        self.n_bytes = self.measures["n_bytes"]

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= BROADCAST_BYTES

    def join(
        self, rows: DataFrame, how: str = "inner", spread_by: Sequence[str] = ()
    ) -> DataFrame:
        """Join `rows` to the table, using a broadcast join if it is small and a shuffle join otherwise.

        If `rows` may be skewed, set `spread_by` to columns that distinguish rows within a key.
        """
        if self.is_small:
            return rows.join(F.broadcast(self.table), self.on, how)
        if spread_by:
            return salted_join(rows, self.table, self.on, spread_by, how)
        return rows.join(self.table.hint("merge"), self.on, how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: list[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join, salting each hot key in `rows` in proportion to its row count.

    The salt is a hash of the `spread_by` columns, so computing it reads no other columns. Rows of
    `table` are replicated only for hot keys. Null keys never match and are distributed across all
    tasks. `how` must be inner or one of the left join types.
    """
    hot_keys = F.broadcast(_find_hot_keys(rows, on))
    n_salts = F.coalesce("_salts", F.lit(1))
    row_hash = F.xxhash64(*spread_by)
    has_key = F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in on))
    salt = F.when(has_key, F.pmod(row_hash, n_salts)).otherwise(row_hash)
    salted = rows.join(hot_keys, on, "left").select(*rows.columns, salt.alias("_salt"))
    replicated = table.join(hot_keys, on, "left").select(
        *table.columns, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_salt")
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def deduplicate_hot_keys(rows: DataFrame, on: list[str]) -> DataFrame:
    """Deduplicate rows for hot keys only. All other rows pass through without a shuffle."""
    hot_keys = F.broadcast(_find_hot_keys(rows, on))
    if hot_keys.isEmpty():
        return rows
    return union_all(
        [
            rows.join(hot_keys, on, "left_anti"),
            rows.join(hot_keys, on, "left_semi").distinct(),
        ]
    )


def bloom_filter_by_id(
    rows: DataFrame, target_ids: DataFrame, id_column: str
) -> DataFrame:
    """Filter `rows` to the integer ids in `target_ids`, allowing false positives.

    Uses a Bloom filter with one bit per id, so `rows` is not shuffled. Adjacent ids share a word,
    which makes the filter small and nearly exact for dense ids. The false positive rate grows with
    the number of target ids.
    """
    word_hash = f"xxhash64(shiftright(bigint(`{id_column}`), 6))"
    word_index = F.expr(f"pmod({word_hash}, {FILTER_WORDS})")
    bitmask = F.expr(
        f"shiftleft(1L, int((`{id_column}` ^ shiftright({word_hash}, 32)) & 63))"
    )
    bitset = checkpoint(
        target_ids.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) != 0
    )
    return rows.join(F.broadcast(bitset), might_contain, "left_semi")


def _find_hot_keys(rows: DataFrame, on: list[str]) -> DataFrame:
    n_salts = F.ceil(F.count("*") / (HOT_KEY_SAMPLE * ROWS_PER_SALT))
    sampled = rows.select(on).sample(HOT_KEY_SAMPLE, seed=0)
    hot_keys = sampled.groupBy(on).agg(n_salts.alias("_salts")).filter("_salts > 1")
    return checkpoint(hot_keys.orderBy(F.desc("_salts")).limit(MAX_HOT_KEYS))


def row_bytes(schema: StructType) -> Column:
    """Estimate the in-memory size of a row of numeric, string, binary and numeric array columns."""
    size_exprs = [f"{16 * len(schema)}L"]
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(f"8L * coalesce(array_size(`{field.name}`), 0)")
    return F.expr(" + ".join(size_exprs))
