"""An inverted index from words to pool tiles, used to prune the tiles that a search has to scan.

For each label, word and tile, the index stores an upper `bound` on the overlap of any row found
through that word, and the lowest row id with that bound. See `kernels.postings` for the bounds.
A search scans a tile only if one of its words has an entry there that meets its threshold (`bar`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmood.kernels.postings import ANY_ROW, best_postings
from topicmood.operators.grouped import apply_per_batch
from topicmood.operators.lookup import LookupTable
from topicmood.operators.profiles import TopicProfiles
from topicmood.runtime import ScratchSpace, run_concurrently, union_all

_POSTING_LIST_KEY = ["label", "word"]
_POSTING_SCHEMA = "label int, tile bigint, word string, bound int, row_id bigint"


class TileIndex:
    """An index over materialized rows from `CandidatePool.tiles`, built without shuffling them."""

    def __init__(self, rows: DataFrame, scratch: ScratchSpace) -> None:
        postings = apply_per_batch(rows, best_postings, _POSTING_SCHEMA)
        best_posting = F.expr(
            "max(struct(bound AS overlap, ~row_id AS earliness)) AS best"
        )
        self.entries = scratch.stash(
            postings.groupBy(*_POSTING_LIST_KEY, "tile").agg(best_posting)
        )

    def visits(
        self, searches: DataFrame, profiles: TopicProfiles, tiles: range
    ) -> DataFrame:
        """Pair each materialized search with every `tile` in `tiles` that may beat its threshold.

        The bound is part of the join key, so a search never matches an entry below its threshold,
        and the cost scales with the number of matching pairs rather than searches times tiles.
        """
        entries = self.entries.filter(F.col("tile").between(tiles[0], tiles[-1]))
        entries = entries.withColumn("bound", F.col("best.overlap"))
        bounds = entries.groupBy(_POSTING_LIST_KEY).agg(
            F.collect_set("bound").alias("bounds")
        )
        bounds, entries = run_concurrently(
            searches.sparkSession,
            lambda: LookupTable(
                bounds, _POSTING_LIST_KEY, highest=F.max(F.array_max("bounds"))
            ),
            lambda: LookupTable(entries, [*_POSTING_LIST_KEY, "bound"]),
        )
        # A search without a threshold accepts any row, so looking up its words would add no tiles.
        word_searches = searches.filter(
            F.col("bar.overlap") <= bounds.measures["highest"]
        )
        wildcard_searches = searches.filter("coalesce(bar.overlap, 0) = 0").withColumn(
            "word", F.lit(ANY_ROW)
        )
        probes = bounds.join(
            union_all([profiles.words_of(word_searches), wildcard_searches]),
            spread_by=["topic"],
        )
        eligible_bounds = "explode(filter(bounds, bound -> bound >= coalesce(bar.overlap, 0))) AS bound"
        matches = entries.join(
            probes.selectExpr("* EXCEPT (bounds)", eligible_bounds), spread_by=["topic"]
        )
        return (
            matches.filter("bar IS NULL OR best >= bar")
            .select(*searches.columns, "tile")
            .distinct()
        )
