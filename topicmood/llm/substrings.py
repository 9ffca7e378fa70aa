"""Exact substring deduplication across a corpus, using seed-and-extend matching.

1. Winnowing (Schleimer et al., 2003) selects the n-gram with the lowest hash in each window as its
   *anchor*. Identical windows select the same anchor, so no duplicate is missed. A *seed* is one
   occurrence of an anchor, and its *passage* spans the windows that selected it.
2. Seeds are joined on anchor, and those whose anchor occurs only once are dropped.
3. Seeds with identical passages match in full and are deduplicated to one *variant*. Even if a
   third of the corpus is copies of one text, it adds only one row per anchor to the later stages.
4. The words of each anchor's variants are fetched, and all variants are extended left and right
   together. Each step refines the equivalence classes that still match, avoiding pairwise
   comparisons.
5. Matches that meet the minimum length are merged into each document's maximal repeated spans.

Passages are compared by 128 bits of hashes, while extension compares the actual words. Full texts
are never shuffled: passage lookups and spans to remove are joined to them through `sidecars`.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmood.kernels.arrays import concat_ranges, find_runs
from topicmood.llm.sidecars import SidecarTable
from topicmood.llm.tasks import (
    TEXT_KEY,
    Columns,
    columns_of,
    with_text_key,
    map_texts,
    compute_shard_count,
)
from topicmood.llm.words import (
    PhraseHasher,
    TokenizedTexts,
    counts_to_bounds,
    counts_to_group_ids,
)
from topicmood.operators.grouped import apply_grouped, extend_schema
from topicmood.operators.lookup import salted_join
from topicmood.runtime import ScratchSpace, stash, union_all

MIN_WORDS = 35
ANCHOR_WORDS = 8
# Hot anchors with more seeds than this are matched by a join on windows instead of in one task.
CROWDED_SEEDS = 2**12
# Approximate number of variants that one task extends together.
VARIANTS_PER_SHARD = 2**14

_SPAN_COLUMNS = [*TEXT_KEY, "start", "length"]
_SPAN_SCHEMA = "text_id bigint, version int, start int, length int"


def remove_repeated_passages(
    documents: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Remove every sequence of `min_words` words that occurs more than once in the corpus.

    Returns one row per input row, with `doc_id`, `n_words`, `n_removed`, `repeats` (word ranges with
    zero-based `start` and exclusive `end`) and `text` (the remaining words, joined by single spaces).

    All occurrences are removed, including the first, so no tie-breaking is needed and duplicate rows
    count as repeats of each other. Null and empty texts have no words, and very long texts are
    searched in full. A null `doc_id` is preserved, other columns are ignored, and empty input
    returns no rows.
    """
    texts = with_text_key(documents, "doc_id")
    matches = find_repeated_spans(texts.drop("doc_id"), min_words, anchor_words)
    fields = "n_words long, n_removed long, repeats array<struct<start: int, end: int>>, text string"
    schema = extend_schema(texts, ["doc_id"], fields)
    return SidecarTable(texts, matches, TEXT_KEY).map_texts(
        _remove_spans, schema, "left"
    )


def find_repeated_spans(
    texts: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return the repeated `spans`, which may overlap, of each `with_text_key` text that has any."""
    if not 1 <= anchor_words <= min_words:
        raise ValueError(
            f"an anchor must have 1 to {min_words} words, not {anchor_words}"
        )
    with ScratchSpace(texts.sparkSession) as scratch:
        winnow = partial(_winnow_seeds, window=min_words, anchor_words=anchor_words)
        schema = f"{_SPAN_SCHEMA}, before int, anchor bigint, digest bigint"
        all_seeds = scratch.stash(map_texts(texts, winnow, schema))
        seeds = scratch.stash(_filter_shared_anchors(all_seeds))
        scratch.release(all_seeds)

        variants = scratch.stash(_distinct_variants(seeds, texts, scratch))
        singletons = variants.filter("n_copies = 1").select(*TEXT_KEY, "start")
        full_matches = seeds.join(singletons, singletons.columns, "left_anti")
        is_hot_anchor = F.col("n_seeds") > CROWDED_SEEDS
        partial_matches = [
            _extend_matches(variants.filter(~is_hot_anchor), min_words, anchor_words),
            _match_windows(variants.filter(is_hot_anchor), min_words),
        ]
        spans = union_all(
            df.select(_SPAN_COLUMNS) for df in (full_matches, *partial_matches)
        )
        return stash(
            spans.groupBy(TEXT_KEY).agg(
                F.expr("collect_list((start, length)) AS spans")
            )
        )


def _filter_shared_anchors(seeds: DataFrame) -> DataFrame:
    anchors = seeds.groupBy("anchor").agg(
        F.count("*").alias("n_seeds"),
        (F.min("digest") != F.max("digest")).alias("is_varied"),
    )
    return salted_join(
        seeds, anchors.filter("n_seeds > 1"), ["anchor"], ["text_id", "start"]
    )


def _distinct_variants(
    seeds: DataFrame, texts: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return one seed per distinct `passage`, with its text, for anchors with multiple passages."""
    location = F.struct(*_SPAN_COLUMNS, "before")
    variants = seeds.filter("is_varied").groupBy("anchor", "digest", "n_seeds")
    variants = variants.agg(
        F.min(location).alias("place"), F.count("*").alias("n_copies")
    )
    variants = variants.select("place.*", "anchor", "n_seeds", "n_copies")
    text_spans = variants.groupBy(TEXT_KEY).agg(
        F.collect_list(F.struct(*variants)).alias("spans")
    )
    schema = extend_schema(variants, variants.columns, "passage string")
    sidecar_table = SidecarTable(
        texts, text_spans, TEXT_KEY, scratch.folder("sidecars")
    )
    return sidecar_table.map_texts(_fetch_passages, schema, "inner")


def _extend_matches(variants: DataFrame, window: int, anchor_words: int) -> DataFrame:
    n_shards = compute_shard_count(
        variants.sparkSession, variants.count(), VARIANTS_PER_SHARD
    )
    sharded = variants.withColumn("shard", F.pmod("anchor", F.lit(n_shards)))
    kernel = partial(_extend_shard, window=window, anchor_words=anchor_words)
    return apply_grouped(sharded, ["shard"], kernel, _SPAN_SCHEMA, n_shards)


def _match_windows(variants: DataFrame, window: int) -> DataFrame:
    """Find exact matches for hot anchors by exploding passages into windows and joining on them."""
    windows = variants.selectExpr("*", "split(passage, ' ') AS words").selectExpr(
        "*", f"explode(sequence(0, length - {window})) AS shift"
    )
    windows = windows.selectExpr(
        *TEXT_KEY,
        "n_copies",
        "start + shift AS start",
        f"{window} AS length",
        f"unhex(md5(concat_ws(' ', slice(words, shift + 1, {window})))) AS digest",
    )
    duplicates = windows.groupBy("digest").count().filter("count > 1")
    candidates = windows.filter("n_copies = 1")
    return salted_join(
        candidates, duplicates, ["digest"], ["text_id", "start"], "left_semi"
    )


def _winnow_seeds(batch: pa.RecordBatch, window: int, anchor_words: int) -> Columns:
    words = TokenizedTexts.of(batch["text"])
    hasher = PhraseHasher(words.fingerprints())
    positions = np.arange(max(len(words.strings) - anchor_words + 1, 0))
    hashes = hasher.at(positions, anchor_words)

    # Pack the position into the low bits, so that each window's minimum also gives its argmin.
    minima = hashes >> np.uint64(32) << np.uint64(32) | positions.view(np.uint64)
    width = 1
    while step := min(width, window - anchor_words + 1 - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step

    n_windows = np.maximum(words.counts - window + 1, 0)
    windows = concat_ranges(words.bounds[:-1], n_windows)
    argmins = minima[windows].astype(np.uint32)
    runs, _ = find_runs(argmins)
    starts = windows[runs]
    anchors = argmins[runs]
    row_ids = counts_to_group_ids(n_windows)[runs]
    lengths = np.diff(runs, append=len(windows)) + window - 1
    return {
        **columns_of(batch.select(TEXT_KEY).take(row_ids)),
        "start": starts - words.bounds[row_ids],
        "length": lengths,
        "before": anchors - starts,
        "anchor": hashes[anchors].view(np.int64),
        "digest": hasher.at(starts, lengths).view(np.int64),
    }


def _fetch_passages(batch: pa.RecordBatch) -> Columns:
    words, starts, lengths = _locate_spans(batch)
    spans = pa.RecordBatch.from_struct_array(batch["spans"].flatten())
    return {
        **columns_of(spans),
        "passage": words.joined(concat_ranges(starts, lengths), lengths),
    }


def _extend_shard(variants: pa.Table, window: int, anchor_words: int) -> pa.Table:
    """Return the longest span around each variant's anchor covered by full-window matches."""
    words = TokenizedTexts.of(variants["passage"].combine_chunks())
    word_ids = words.strings.dictionary_encode().indices.to_numpy()
    anchor_offsets = variants["before"].to_numpy()
    lengths = words.counts
    sentinels = len(word_ids) + np.arange(len(variants))

    def refine(classes: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return np.unique(classes * (sentinels[-1] + 1) + keys, return_inverse=True)[1]

    def refine_by_word(classes: np.ndarray, offset: int) -> np.ndarray:
        """Split by the word at `offset` from the anchor, or a unique sentinel if out of bounds."""
        positions = anchor_offsets + offset
        ids = word_ids.take(words.bounds[:-1] + positions, mode="clip")
        return refine(
            classes, np.where((positions >= 0) & (positions < lengths), ids, sentinels)
        )

    anchor_classes = np.zeros(len(variants), np.int64)
    for offset in range(anchor_words):
        anchor_classes = refine_by_word(anchor_classes, offset)
    n_extra = window - anchor_words
    left_classes = [anchor_classes]
    right_classes = [anchor_classes]
    for distance in range(n_extra):
        left_classes.append(refine_by_word(left_classes[-1], -1 - distance))
        right_classes.append(refine_by_word(right_classes[-1], anchor_words + distance))

    # A match fills a window if it extends k words to the left and `n_extra - k` to the right.
    window_classes = map(refine, left_classes, reversed(right_classes))
    matches = np.stack(
        [np.bincount(classes)[classes] > 1 for classes in window_classes]
    )
    max_left = n_extra - matches[::-1].argmax(axis=0)
    max_right = n_extra - matches.argmax(axis=0)
    start = variants["start"].to_numpy() + anchor_offsets - max_left
    length = max_left + anchor_words + max_right
    spans = {**columns_of(variants), "start": start, "length": length}
    return pa.table(spans).select(_SPAN_COLUMNS).filter(matches.any(axis=0))


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words, starts, lengths = _locate_spans(batch)
    row_ids = words.owners
    n_bins = len(words.strings) + 1
    deltas = np.bincount(starts, None, n_bins) - np.bincount(
        starts + lengths, None, n_bins
    )
    is_removed = np.cumsum(deltas)[:-1] > 0
    n_removed = np.diff(counts_to_bounds(is_removed)[words.bounds])

    runs, _ = find_runs(row_ids, is_removed)
    ranges = np.stack([runs, runs + np.diff(runs, append=len(row_ids))])[
        :, is_removed[runs]
    ]
    range_rows = row_ids[ranges[0]]
    repeats = pa.StructArray.from_arrays(
        [*(ranges - words.bounds[range_rows])], ["start", "end"]
    )
    list_offsets = counts_to_bounds(np.bincount(range_rows, minlength=len(batch)))
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": n_removed,
        "repeats": pa.ListArray.from_arrays(list_offsets, repeats),
        "text": words.joined(np.flatnonzero(~is_removed), words.counts - n_removed),
    }


def _locate_spans(
    batch: pa.RecordBatch,
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Return the tokenized texts, and each span's batch-level word offset and length."""
    words = TokenizedTexts.of(batch["text"])
    spans = batch["spans"].flatten()
    row_ids = counts_to_group_ids(
        batch["spans"].value_lengths().fill_null(0).to_numpy()
    )
    starts = words.bounds[row_ids] + spans.field("start").to_numpy()
    return words, starts, spans.field("length").to_numpy().astype(np.int64)
