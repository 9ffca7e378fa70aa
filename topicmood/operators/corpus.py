"""Per-topic corpora: a topic's own rows followed by rows borrowed from a pool, split into folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmood.operators.lookup import LookupTable, salted_join, bloom_filter_by_id
from topicmood.operators.messages import RAW_COLUMNS, labelled_rows, shift_labels
from topicmood.operators.ordering import number_by_id
from topicmood.operators.quotas import topic_quotas
from topicmood.operators.similarity import CandidatePool, PoolSearch
from topicmood.runtime import (
    checkpoint,
    run_concurrently,
    estimate_num_tasks,
    union_all,
)
from topicmood.scales import NUM_FOLDS, MIN_TOPIC_ROWS, SentimentScale

ORIGIN_OWN = "own"
ORIGIN_BORROWED = "borrowed"

# A corpus is a sequence of segments: the topic's own rows, then one borrowed segment per label.
_OWN_SEGMENT = -1
# Corpora are repartitioned in contiguous ranges of this many rows. This spreads a large topic
# across tasks while colocating enough rows to pre-aggregate term counts before the shuffle.
_ROWS_PER_RANGE = 2048


def build_corpus(
    train: DataFrame,
    pool: DataFrame | None,
    scale: SentimentScale,
    pool_share: float | None = None,
    folds: int = NUM_FOLDS,
    min_rows: int = MIN_TOPIC_ROWS,
) -> DataFrame:
    """Build the corpus of every topic with at least `min_rows` usable training rows.

    Own rows are ordered by `row_id`, and borrowed rows by label and then rank. `position` numbers
    the rows from 1 to `n_rows`, and `fold` splits them into contiguous folds. Labels are shifted
    to start at 0, and text and annotations stay raw. Without a `pool`, no rows are borrowed.

    Both inputs are scanned several times, for a few columns each; pass tables or checkpoints.
    """
    share = scale.pool_share if pool_share is None else pool_share
    return build_corpora(train, pool, scale, [share], folds, min_rows).drop(
        "pool_share"
    )


def build_corpora(
    train: DataFrame,
    pool: DataFrame | None,
    scale: SentimentScale,
    pool_shares: Sequence[float],
    folds: int = NUM_FOLDS,
    min_rows: int = MIN_TOPIC_ROWS,
) -> DataFrame:
    """Build a corpus as in `build_corpus` for each `pool_share`.

    The pool is searched once: smaller shares use a prefix of the rows selected for the largest.
    """
    if not 2 <= folds <= min_rows:
        raise ValueError(f"{folds} folds can't be cut from topics of {min_rows} rows")
    uses_pool = pool is not None and any(pool_shares)

    def plan_segments() -> tuple[CandidatePool | None, LookupTable]:
        """Size the segments from quotas and pool supply, without waiting for the search."""
        candidates = CandidatePool(pool, scale) if uses_pool else None
        sizes = union_all(
            _segment_sizes(
                train, scale, share, min_rows, candidates.supply if candidates else {}
            )
            for share in set(pool_shares)
        )
        return candidates, _compute_segment_offsets(sizes, ["pool_share", "topic"])

    rows, (candidates, segments), search = run_concurrently(
        train.sparkSession,
        lambda: _own_rows(train, scale),
        plan_segments,
        lambda: (
            PoolSearch(train, scale, max(pool_shares), min_rows) if uses_pool else None
        ),
    )
    if uses_pool:
        selected = shift_labels(search.select(candidates), scale)
        is_small = segments.is_small and candidates.n_tiles == 1
        rows = union_all([rows, _borrowed_rows(selected, pool, is_small)])
    return _assign_positions(rows, segments).withColumn(
        "fold", contiguous_fold("position", "n_rows", folds)
    )


def contiguous_fold(position: str, n_rows: str, folds: int) -> Column:
    """Map a position to its fold, both 1-based. The first `n_rows mod folds` get one extra row."""
    base_size = f"({n_rows} div {folds})"
    n_large_folds = f"({n_rows} % {folds})"
    return F.expr(
        f"""int(1 + CASE WHEN {position} <= {n_large_folds} * ({base_size} + 1)
                         THEN ({position} - 1) div ({base_size} + 1)
                         ELSE ({position} - 1 - {n_large_folds}) div {base_size} END)"""
    )


def stratify_folds(corpus: DataFrame, folds: int = NUM_FOLDS) -> DataFrame:
    """Sort each corpus by label and assign folds round-robin to balance their label distribution."""
    rows = checkpoint(corpus.drop("n_rows")).withColumn("segment", F.col("label"))
    sizes = rows.groupBy("topic", "segment").agg(F.count("*").alias("size"))
    numbered, segments = run_concurrently(
        rows.sparkSession,
        lambda: number_by_id(rows, ["topic", "segment"], "position", "row_no"),
        lambda: _compute_segment_offsets(sizes, ["topic"]),
    )
    round_robin_fold = F.expr(f"int((position - 1) % {folds} + 1)")
    return _assign_positions(numbered, segments).withColumn("fold", round_robin_fold)


def split_counts(corpus: DataFrame, folds: int = NUM_FOLDS) -> DataFrame:
    """Count the training and test rows per topic, fold and label present in the topic."""
    fold_counts = corpus.groupBy("topic", "label", "fold").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("origin") == ORIGIN_BORROWED).alias("n_borrowed"),
    )
    splits = fold_counts.withColumn(
        "split", F.explode(F.sequence(F.lit(1), F.lit(folds)))
    )
    counts = splits.groupBy("topic", "split", "label").agg(
        F.expr("sum(if(fold != split, n, 0)) AS n_train"),
        F.expr("sum(if(fold = split, n, 0)) AS n_test"),
        F.expr("sum(if(fold = split, n_borrowed, 0)) AS n_test_borrowed"),
    )
    return counts.withColumnRenamed("split", "fold")


def _own_rows(train: DataFrame, scale: SentimentScale) -> DataFrame:
    return number_by_id(
        labelled_rows(train, scale), ["topic"], "row_id", "row_no"
    ).selectExpr(
        "*",
        f"'{ORIGIN_OWN}' AS origin",
        "topic AS source_topic",
        f"{_OWN_SEGMENT} AS segment",
    )


def _borrowed_rows(selected: DataFrame, pool: DataFrame, is_small: bool) -> DataFrame:
    messages = pool.selectExpr("row_id", "topic AS source_topic", *RAW_COLUMNS)
    ranked = selected.selectExpr(
        "topic",
        "row_id",
        "label",
        "pick_no AS row_no",
        f"'{ORIGIN_BORROWED}' origin",
        "label AS segment",
    )
    if is_small:
        return ranked.join(messages, "row_id")
    ranked = checkpoint(ranked)
    # Salt the join: a heavily annotated row may be selected by every topic, making its id a hot key.
    return salted_join(
        ranked,
        bloom_filter_by_id(messages, ranked, "row_id"),
        ["row_id"],
        spread_by=["topic"],
    )


def _segment_sizes(
    train: DataFrame,
    scale: SentimentScale,
    pool_share: float,
    min_rows: int,
    supply: dict[int, int],
) -> DataFrame:
    supply_literals = ", ".join(f"{supply.get(label, 0)}L" for label in scale.labels)
    n_borrowed = f"least(quota, array({supply_literals})[label])"
    quotas = shift_labels(topic_quotas(train, scale, pool_share, min_rows), scale)
    label_sizes = quotas.selectExpr(
        "topic",
        f"stack(2, {_OWN_SEGMENT}, n_class, label, {n_borrowed}) AS (segment, size)",
    )
    sizes = label_sizes.groupBy("topic", "segment").agg(F.sum("size").alias("size"))
    return sizes.withColumn("pool_share", F.lit(float(pool_share)))


def _compute_segment_offsets(sizes: DataFrame, by: Sequence[str]) -> LookupTable:
    """Compute each segment's start offset `n_before` and the size `n_rows` of its corpus."""
    partition_clause = f"PARTITION BY {', '.join(by)}"
    segments = sizes.selectExpr(
        "*",
        f"sum(size) OVER ({partition_clause} ORDER BY segment) - size AS n_before",
        f"sum(size) OVER ({partition_clause}) AS n_rows",
    )
    return LookupTable(segments, ["topic", "segment"], n_corpus_rows=F.sum("size"))


def _assign_positions(rows: DataFrame, segments: LookupTable) -> DataFrame:
    """Convert `row_no` to a corpus `position`, dropping rows beyond their segment's size."""
    positioned = segments.join(rows, spread_by=["row_no"]).filter("row_no <= size")
    positioned = positioned.withColumn("position", F.expr("n_before + row_no"))
    num_partitions = estimate_num_tasks(
        rows.sparkSession, segments.measures["n_corpus_rows"]
    )
    repartitioned = positioned.repartition(
        num_partitions, "topic", F.expr(f"position div {_ROWS_PER_RANGE}")
    )
    return repartitioned.drop("segment", "size", "n_before", "row_no")
