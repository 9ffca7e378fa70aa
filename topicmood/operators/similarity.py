"""Top-k similarity search for the pool rows whose categories best match each topic.

A pool row's *overlap* with a topic is the number of its category words, including duplicates, that
occur in the topic's training rows. Nearly every topic shares a word with nearly every row, so
joining the two on words would amount to a cross join. Instead:

1. The pool is range-partitioned into *tiles*, longest category strings first, since those have the
   highest potential overlap.
2. Every *search*, one per topic and label, scans the first tile. Its lowest-ranked selected row
   sets the threshold (the `bar` column) that later candidates must beat.
3. The remaining tiles are processed in batches of increasing size. An inverted index with upper
   bounds prunes the tiles that cannot beat a search's threshold.
4. Each tile is cogrouped with its searches in *cohorts* sized to fit in one task. Within the task,
   the same kind of index narrows each search down to the few strings it has to score.
"""

from __future__ import annotations

from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmood.functions.text import clean_categories
from topicmood.kernels import overlap
from topicmood.operators.grouped import Kernel, apply_cogrouped
from topicmood.operators.lookup import LookupTable
from topicmood.operators.messages import filter_on_scale, filter_valid_rows
from topicmood.operators.ordering import number_rows
from topicmood.operators.profiles import TopicProfiles
from topicmood.operators.quotas import topic_quotas
from topicmood.operators.tile_index import TileIndex
from topicmood.runtime import (
    ScratchSpace,
    checkpoint,
    run_concurrently,
    repartition_small_scan,
    stash,
    union_all,
)
from topicmood.scales import MIN_TOPIC_ROWS, SentimentScale

SEARCH_KEY = ["topic", "label"]

COHORT_TOPICS = 2**13
# Approximate maximum number of rows a cohort may select from a tile. Its task holds them all.
COHORT_PICKS = 2**20
TILE_ROWS = 2**16
# Each batch of tiles multiplies the total number of tiles searched by this factor.
WAVE_GROWTH = 32

_TILE_KEY = ["label", "tile"]
_PICK_COLUMNS = ["topic", "row_id", "label", "overlap"]
_PICK_SCHEMA = "topic string, row_id bigint, label int, overlap int, pick_no bigint"
_LEVEL_SCHEMA = "topic string, label int, overlap int, n_candidates bigint"
# Approximates the word count of a string before it is cleaned. Does not affect results.
_SEPARATOR_COUNT_SQL = (
    "length(categories) - length(replace(replace(categories, '/'), ' '))"
)
# Strings with a common prefix share a tile. Sorting the rest by hash keeps the sampled keys short.
_SORT_PREFIX_CHARS = 24

# Cogroup inputs: tile rows and search-tile pairs, both with their tile's `n_cohorts`, followed by
# the total number of cogroups.
type _Meetings = tuple[DataFrame, DataFrame, int]


class CandidatePool:
    """The rows that may be borrowed, with their count per label in `supply`."""

    def __init__(self, messages: DataFrame, scale: SentimentScale) -> None:
        self.rows = filter_on_scale(messages, scale).select(
            "row_id", "label", "categories"
        )
        counts = self.rows.selectExpr(
            *[f"count_if(label = {label})" for label in scale.labels]
        )
        self.supply: dict[int, int] = dict(zip(scale.labels, counts.first()))
        self.n_tiles = max(ceil(max(self.supply.values()) / TILE_ROWS), 1)

    def tiles(self, scratch: ScratchSpace) -> DataFrame:
        """Clean `categories` and assign each row to one of its label's tiles.

        Identical strings are adjacent so that they are scored once, and may span several tiles.
        """
        cleaned = {"categories": clean_categories(F.col("categories"))}
        if self.n_tiles == 1:
            return repartition_small_scan(self.rows).withColumns(
                {**cleaned, "tile": F.expr("0L")}
            )
        prefix = F.substring("categories", 1, _SORT_PREFIX_CHARS)
        sort_keys = [
            F.expr(_SEPARATOR_COUNT_SQL).desc(),
            prefix,
            F.hash("categories"),
            "row_id",
        ]
        partitioned = self.rows.repartitionByRange(self.n_tiles, *sort_keys)
        sorted_rows = partitioned.sortWithinPartitions("label", "categories")
        tile = F.spark_partition_id().cast("long")
        return scratch.stash(sorted_rows.withColumns({**cleaned, "tile": tile}))


class PoolSearch:
    """The quotas and category words of all modelled topics, ready to be matched against pools."""

    def __init__(
        self,
        train: DataFrame,
        scale: SentimentScale,
        pool_share: float,
        min_rows: int = MIN_TOPIC_ROWS,
    ) -> None:
        self.scale = scale
        quotas = topic_quotas(train, scale, pool_share, min_rows)
        label_filters = {c + scale.shift: F.col("label") == c for c in scale.labels}
        topic_aggs = {
            f"n_{c}": F.count_if(has_label) for c, has_label in label_filters.items()
        }
        pick_aggs = {
            f"picks_{c}": F.sum(F.when(has_label, _max_picks_per_tile()))
            for c, has_label in label_filters.items()
        }
        self._quotas, self._profiles = run_concurrently(
            train.sparkSession,
            lambda: LookupTable(
                quotas.select(*SEARCH_KEY, "quota"),
                SEARCH_KEY,
                **topic_aggs,
                **pick_aggs,
            ),
            lambda: TopicProfiles(filter_valid_rows(train, scale)),
        )
        n_topics, n_picks = (
            max(map(self._quotas.measures.get, aggs))
            for aggs in (topic_aggs, pick_aggs)
        )
        self._fewest_cohorts = max(ceil(n_topics / COHORT_TOPICS), 1)
        self._n_cohorts = max(self._fewest_cohorts, ceil(n_picks / COHORT_PICKS))

    @property
    def quotas(self) -> DataFrame:
        """The `topic`, `label` and `quota` of every search."""
        return self._quotas.table

    def overlap_counts(self, pool: CandidatePool) -> DataFrame:
        """Count the pool rows per topic, label and `overlap`, as `n_candidates`."""
        with ScratchSpace(pool.rows.sparkSession) as scratch:
            rows = pool.tiles(scratch)
            cogroup_inputs = self._with_all(
                rows, pool.n_tiles, self.quotas, self._fewest_cohorts
            )
            partial_counts = self._meet(
                *cogroup_inputs, overlap.count_levels, _LEVEL_SCHEMA
            )
            total = F.sum("n_candidates").alias("n_candidates")
            return checkpoint(partial_counts.groupBy(*SEARCH_KEY, "overlap").agg(total))

    def select(self, pool: CandidatePool, quality: float = 1.0) -> DataFrame:
        """Fill each quota with the highest-overlap pool rows, breaking ties by lowest `row_id`.

        Returns `topic`, `row_id`, `label`, `overlap` and `pick_no`. With `quality` below 1, a search
        stops early once its picks are guaranteed to reach that fraction of the optimal total overlap.
        """
        if not 0 < quality <= 1:
            raise ValueError(f"quality must be above 0 and at most 1, not {quality}")
        return self._compete(pool, [], quality)

    def weakest(self, picks: DataFrame) -> DataFrame:
        """Return the lowest-ranked pick of each search whose quota is filled."""
        with_quotas = self._quotas.join(picks, spread_by=["row_id"])
        return with_quotas.filter("pick_no = quota").select(picks.columns)

    def rivals(self, cutoff_picks: DataFrame, pool: CandidatePool) -> DataFrame:
        """Like `select`, limited to rows that outrank the `cutoff_picks` from an earlier pool."""
        return self._compete(pool, [cutoff_picks], 1.0)

    def best_of(self, picks: DataFrame, candidates: DataFrame) -> DataFrame:
        """Merge two sets of picks, re-rank them and keep the top rows within each quota."""
        combined = union_all(
            [picks.select(_PICK_COLUMNS), candidates.select(_PICK_COLUMNS)]
        )
        ranked = number_rows(
            combined, SEARCH_KEY, [F.desc("overlap"), "row_id"], "pick_no"
        )
        within_quota = self._quotas.join(ranked, spread_by=["row_id"]).filter(
            "pick_no <= quota"
        )
        return within_quota.select(*_PICK_COLUMNS, "pick_no")

    def _compete(
        self, pool: CandidatePool, previous_picks: list[DataFrame], quality: float
    ) -> DataFrame:
        """Return the top pool rows among those that could displace any `previous_picks`."""
        spark = pool.rows.sparkSession
        kernel = partial(overlap.best_rows, quality=quality)
        with ScratchSpace(spark) as scratch:
            rows = pool.tiles(scratch)
            cogroup_inputs = self._with_all(
                rows, 1, self._searches(previous_picks), self._n_cohorts
            )
            initial_picks = self._meet(*cogroup_inputs, kernel, _PICK_SCHEMA)
            if pool.n_tiles == 1:
                return initial_picks
            picks, index = run_concurrently(
                spark,
                partial(scratch.stash, initial_picks),
                partial(TileIndex, rows, scratch),
            )
            batch = range(1)
            while batch := range(
                batch.stop, min(batch.stop * WAVE_GROWTH, pool.n_tiles)
            ):
                searches = self._searches([*previous_picks, picks])
                searches = (
                    _raise_overlap_thresholds(searches, picks, quality)
                    if quality < 1
                    else searches
                )
                search_tiles = scratch.stash(
                    index.visits(scratch.stash(searches), self._profiles, batch)
                )
                batch_rows = rows.filter(F.col("tile").between(batch[0], batch[-1]))
                candidates = scratch.stash(
                    self._meet(
                        *_pair_tiles_with_searches(batch_rows, search_tiles),
                        kernel,
                        _PICK_SCHEMA,
                    )
                )
                materialize = stash if batch.stop == pool.n_tiles else scratch.stash
                picks = materialize(self._challenge(picks, candidates))
            return picks

    def _searches(self, picks: list[DataFrame]) -> DataFrame:
        """Return the searches. Where `picks` fill a quota, the last pick sets the `bar` threshold."""
        searches = self.quotas.filter("quota > 0")
        if not picks:
            return searches
        threshold = F.expr("max(struct(overlap, ~row_id AS earliness)) AS bar")
        thresholds = self.weakest(union_all(picks)).groupBy(SEARCH_KEY).agg(threshold)
        return searches.join(thresholds, SEARCH_KEY, "left")

    def _challenge(self, picks: DataFrame, candidates: DataFrame) -> DataFrame:
        """Like `best_of`, but avoid shuffling the picks of searches that have no new candidates."""
        candidate_keys = LookupTable(
            candidates.select(SEARCH_KEY).distinct(), SEARCH_KEY
        )
        affected, unaffected = (
            candidate_keys.join(picks, how, ["row_id"]) for how in ("semi", "anti")
        )
        return union_all([self.best_of(affected, candidates), unaffected])

    def _with_all(
        self, rows: DataFrame, n_tiles: int, searches: DataFrame, n_cohorts: int
    ) -> _Meetings:
        """Build cogroup inputs that pair every search with each of the first `n_tiles` tiles."""
        n_cogroups = n_tiles * n_cohorts * self.scale.size
        searches = (
            searches.repartition(n_cogroups, "topic") if n_tiles > 1 else searches
        )
        search_tiles = searches.withColumn(
            "tile", F.expr(f"explode(sequence(0L, {n_tiles - 1}))")
        )
        sides = (rows.filter(F.col("tile") < n_tiles), search_tiles)
        return (
            *[side.withColumn("n_cohorts", F.lit(n_cohorts)) for side in sides],
            n_cogroups,
        )

    def _meet(
        self,
        rows: DataFrame,
        search_tiles: DataFrame,
        n_meetings: int,
        kernel: Kernel,
        schema: str,
    ) -> DataFrame:
        """Apply `kernel` to each tile, cogrouped with each cohort of its searches and their words."""
        rows = rows.withColumn("cohort", F.expr("explode(sequence(0L, n_cohorts - 1))"))
        with_cohorts = search_tiles.withColumn(
            "cohort", F.expr("pmod(xxhash64(topic), n_cohorts)")
        )
        # The left join keeps searches without words, because rows with overlap 0 also qualify.
        search_words = with_cohorts.join(self._profiles.packed, "topic", "left")
        if self._profiles.loose is not None:
            # For oversized profiles, send each tile only the words that occur in it.
            explode_words = "explode(split(categories, ' ')) AS words"
            tile_words = (
                rows.filter("cohort = 0")
                .selectExpr(*_TILE_KEY, explode_words)
                .distinct()
            )
            shared_words = self._profiles.loose.join(tile_words.hint("merge"), "words")
            cohort_topics = with_cohorts.select("topic", *_TILE_KEY, "cohort")
            search_words = union_all(
                [
                    search_words,
                    checkpoint(shared_words.join(cohort_topics, ["topic", *_TILE_KEY])),
                ]
            )
        cogroup_key = F.expr(
            f"(tile * {self._n_cohorts} + cohort) * {self.scale.size} + label"
        )
        sides = [
            side.drop("n_cohorts").withColumn("meeting", cogroup_key)
            for side in (rows, search_words)
        ]
        tasks = max(n_meetings, rows.sparkSession.sparkContext.defaultParallelism)
        return apply_cogrouped(*sides, ["meeting"], kernel, schema, tasks)


def _max_picks_per_tile() -> Column:
    """Return the approximate maximum number of rows that a search can select from one tile."""
    return F.least("quota", F.lit(TILE_ROWS))


def _pair_tiles_with_searches(rows: DataFrame, search_tiles: DataFrame) -> _Meetings:
    """Build cogroup inputs with as many cohorts as each tile needs, dropping unsearched tiles."""
    cohorts_needed = F.greatest(
        F.count("*") / COHORT_TOPICS, F.sum(_max_picks_per_tile()) / COHORT_PICKS
    )
    n_cohorts = F.ceil(cohorts_needed).alias("n_cohorts")
    cohort_counts = LookupTable(
        search_tiles.groupBy(_TILE_KEY).agg(n_cohorts),
        _TILE_KEY,
        n_meetings=F.sum("n_cohorts"),
    )
    rows = cohort_counts.join(rows)
    search_tiles = cohort_counts.join(search_tiles, spread_by=["topic"])
    return rows, search_tiles, cohort_counts.measures["n_meetings"]


def _raise_overlap_thresholds(
    searches: DataFrame, picks: DataFrame, quality: float
) -> DataFrame:
    """Raise each threshold to the `min_useful_overlap` of its picks, and at least enough to exclude ties."""
    partition_by = "PARTITION BY topic, label"
    slack = f"sum(count * overlap) OVER ({partition_by}) * {1 / quality - 1}D"
    running_window = f"OVER ({partition_by} ORDER BY overlap)"
    levels = (
        picks.groupBy(*SEARCH_KEY, "overlap")
        .count()
        .selectExpr(
            *SEARCH_KEY,
            f"(sum(count * overlap) {running_window} + {slack}) / sum(count) {running_window} AS worth",
        )
    )
    min_useful_overlaps = levels.groupBy(SEARCH_KEY).agg(
        F.ceil(F.min("worth")).alias("worth")
    )
    min_overlap = f"int(least(greatest(worth, bar.overlap + 1), {2**31 - 1}))"
    new_threshold = f"if(bar IS NULL, NULL, struct({min_overlap} AS overlap, ~{2**63 - 1}L AS earliness))"
    return (
        searches.join(min_useful_overlaps, SEARCH_KEY, "left")
        .withColumn("bar", F.expr(new_threshold))
        .drop("worth")
    )
