"""Frequent phrase mining with the partition (SON) algorithm of Savasere, Omiecinski and Navathe.

A phrase that is frequent in the corpus must reach the proportional support in at least one shard.
Nearly all distinct phrases do not, and those are never materialised as strings or rows:

1. Mine each shard exhaustively at its local support, representing phrases as short fingerprints.
   A fingerprint collision can add a false candidate but never drop a true one.
2. Store the union of the locally frequent fingerprints in a Bloom filter of bounded size.
3. Scan the corpus again and count every phrase that passes the filter exactly, by its words.

With as many shards as the support, the local support would be 1 and nothing would be pruned. Shards
are therefore few and large, and each is split across many tasks by fingerprint range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sized
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import ceil
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmood.kernels.arrays import find_runs
from topicmood.llm.packets import (
    to_binary_array,
    distinct,
    encode_varints,
    packet_bounds,
    argsort_by_shard,
    decode_varints,
    utf8_bytes,
)
from topicmood.llm.tasks import (
    Batches,
    Columns,
    broadcast_model,
    columns_of,
    map_batches,
    map_rows,
    map_shards,
)
from topicmood.llm.words import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    mix64,
    counts_to_group_ids,
    slice_batches,
)
from topicmood.runtime import ScratchSpace

# Phrases never span any of these characters.
PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"

# The shard count is chosen so that each shard's local support is at least this value.
MIN_LOCAL_SUPPORT = 3
# Approximate maximum number of fingerprints that a task holds in memory.
TASK_PHRASES = 2**22
# Log2 of a task's maximum shuffle fan-out. More ranges require more shuffle rounds.
FAN_OUT_BITS = 8
# Extra fingerprint bits beyond those needed to index every phrase occurrence.
SPARE_BITS = 4
# Bloom filter size limit. An undersized filter passes more false positives to the exact count.
MAX_FILTER_BYTES = 2**26
# Bytes of text per counting block. Each candidate's string is built once per block.
COUNT_BLOCK_BYTES = 2**22
# A merge task flushes its partial counts once it holds this many phrases.
TASK_COUNTS = 2**18

# Estimate used only to size tasks and fingerprints before the first scan.
_BYTES_PER_WORD = 6
_MAX_KEY_BITS = 62
_NORMALISATION_TABLE = bytes.maketrans(
    (ascii_uppercase + PHRASE_DELIMITERS).encode(),
    (ascii_lowercase + "\n" * len(PHRASE_DELIMITERS)).encode(),
)
_KEY_PACKET_SCHEMA = "lane bigint, range bigint, gaps binary"
_COUNT_PACKET_SCHEMA = "shard bigint, names string, counts binary"


@dataclass(frozen=True)
class _MiningPlan:
    """Sizing parameters for a mining run. A *key* is a shard id followed by fingerprint bits."""

    max_words: int
    n_shards: int
    local_support: int
    fingerprint_bits: int
    # Log2 of the number of fingerprint ranges per shard.
    range_bits: int

    @property
    def n_tasks(self) -> int:
        return self.n_shards << self.range_bits

    def fingerprints(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.fingerprint_bits)).view(np.int64)


@dataclass(frozen=True)
class CandidateFilter:
    """A blocked Bloom filter that sets three bits in a single 64-bit word per fingerprint.

    The number of words must be a power of two.
    """

    words: np.ndarray

    @staticmethod
    def places(fingerprints: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(fingerprints.view(np.uint64)).view(np.int64)
        mask1, mask2, mask3 = (1 << (hashes >> shift & 63) for shift in (40, 46, 52))
        return hashes & (n_words - 1), mask1 | mask2 | mask3

    def holds(self, fingerprints: np.ndarray) -> np.ndarray:
        word_indices, masks = self.places(fingerprints, len(self.words))
        return self.words[word_indices] & masks == masks


def count_candidates(documents: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """Return the exact `count` and `n_words` of every candidate `phrase`, per `lang`.

    Candidates include every phrase that occurs at least `min_count` times. They also include the
    empty phrase, whose count is the total number of words in the language.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("min_count and max_words must be positive")
    texts = documents.selectExpr("hex(coalesce(lang, 'und')) AS lang", "text")
    plan = _plan_mining(texts, min_count, max_words)
    texts = texts.withColumn("lang_hash", F.xxhash64("lang"))
    candidates = broadcast_model(
        texts.sparkSession, _build_candidate_filter(_mine_shards(texts, plan))
    )
    count_phrases = partial(_count_partial, plan=plan, candidates=candidates)
    packets = map_batches(texts, count_phrases, _COUNT_PACKET_SCHEMA)
    counts = map_shards(
        packets, plan.n_tasks, _merge_counts, "name string, count bigint"
    )
    totals = counts.groupBy("name").agg(F.sum("count").alias("count"))
    return totals.withColumn("parts", F.split("name", " ")).selectExpr(
        "string(unhex(parts[0])) AS lang",
        "substring(name, length(parts[0]) + 2) AS phrase",
        "size(parts) - 1 AS n_words",
        "count",
    )


def find_frequent_phrases(
    documents: DataFrame, min_count: int = 10, max_words: int = 3
) -> DataFrame:
    """Return the rows of `count_candidates` whose count is at least `min_count`.

    Words are split on spaces, tabs and `PHRASE_DELIMITERS`, and ASCII letters are lowercased.
    Overlapping occurrences and occurrences in duplicate rows are all counted. A null `lang` is
    treated as 'und' and a null text as empty. Long texts are never truncated.
    """
    return count_candidates(documents, min_count, max_words).filter(
        F.col("count") >= min_count
    )


def _plan_mining(texts: DataFrame, min_count: int, max_words: int) -> _MiningPlan:
    (n_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
    n_phrases = (n_bytes or 0) * max_words // _BYTES_PER_WORD
    n_shards = min(max(min_count // MIN_LOCAL_SUPPORT, 1), 2**FAN_OUT_BITS)
    n_tasks = max(
        texts.sparkSession.sparkContext.defaultParallelism, n_phrases // TASK_PHRASES
    )
    bits = min(
        n_phrases.bit_length() + SPARE_BITS, _MAX_KEY_BITS - n_shards.bit_length()
    )
    range_bits = min((ceil(n_tasks / n_shards) - 1).bit_length(), bits)
    return _MiningPlan(
        max_words, n_shards, ceil(min_count / n_shards), bits, range_bits
    )


def _mine_shards(texts: DataFrame, plan: _MiningPlan) -> DataFrame:
    """Return the fingerprints that reach the local support in a shard, delta-encoded as `gaps`.

    Keys are range-partitioned over one or more shuffle rounds. Until the last round, a range is
    too large for one task and is split into sub-partitions called *lanes*. Each round narrows the
    ranges and merges the lanes by the same factor.
    """
    shard = F.pmod(F.hash("text"), F.lit(plan.n_shards)).cast("long")
    bits = min(plan.range_bits, FAN_OUT_BITS)
    lane = F.spark_partition_id() % 2 ** (plan.range_bits - bits)
    partition_keys = partial(_partition_phrase_keys, plan=plan, bits=bits)
    packets = map_batches(
        texts.withColumns({"shard": shard, "lane": lane}),
        partition_keys,
        _KEY_PACKET_SCHEMA,
    )

    def map_range_lanes(kernel: Callable, schema: str) -> DataFrame:
        sharded = packets.withColumn(
            "shard", F.expr(f"range * {2**plan.range_bits}L + lane")
        )
        return map_shards(sharded, plan.n_tasks, kernel, schema)

    while step := min(plan.range_bits - bits, FAN_OUT_BITS):
        bits += step
        packets = map_range_lanes(
            partial(_repartition_keys, plan=plan, bits=bits, step=step),
            _KEY_PACKET_SCHEMA,
        )
    return map_range_lanes(
        partial(_find_locally_frequent, plan=plan), "n_found bigint, gaps binary"
    )


def _build_candidate_filter(locally_frequent: DataFrame) -> CandidateFilter:
    """Build a Bloom filter of all shards' fingerprints.

    Allocates at least 8 bits per fingerprint, capped at `MAX_FILTER_BYTES` in total.
    """
    with ScratchSpace(locally_frequent.sparkSession) as scratch:
        locally_frequent = scratch.stash(locally_frequent)
        (n_found,) = locally_frequent.agg(F.sum("n_found")).first()
        n_words = min(2 ** ((n_found or 0) // 8).bit_length(), MAX_FILTER_BYTES // 8)
        masks = map_rows(
            locally_frequent,
            partial(_compute_filter_bits, n_words=n_words),
            "word int, bits bigint",
        )
        merged = masks.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(n_words, np.int64)
    words[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return CandidateFilter(words)


class _PhraseBatch:
    """A tokenized batch of texts, with methods to hash and count its phrases.

    A phrase's *name* is its hex-encoded language followed by its words, separated by spaces. Its
    hash is likewise seeded with the language hash and updated one word at a time.
    """

    def __init__(self, batch: pa.RecordBatch) -> None:
        data, bounds = utf8_bytes(batch["text"])
        data = np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8)
        segments = pc.split_pattern(
            to_binary_array(data, bounds).view(pa.large_string()), "\n"
        )
        words = TokenizedTexts.of(segments.values)
        encoded = words.strings.dictionary_encode()
        self._batch = batch
        self._vocabulary = encoded.dictionary
        self._word = encoded.indices.to_numpy()
        single_text_bounds = np.array([0, len(self._vocabulary)])
        self._word_hashes = TokenizedTexts(
            self._vocabulary, single_text_bounds
        ).fingerprints()
        # For each word: the index of its text, and whether another word follows in its segment.
        self.owner = counts_to_group_ids(
            np.diff(words.bounds[segments.offsets.to_numpy()])
        )
        self._goes_on = np.ones(len(self.owner), bool)
        self._goes_on[words.bounds[words.bounds > 0] - 1] = False

    def hashes(self, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start index and hash of every phrase occurrence, for each phrase length."""
        starts = np.arange(len(self.owner))
        hashes = self._lang_hashes()[self.owner]
        for prefix_length in range(max_words):
            last_indices = starts + prefix_length
            hashes = self._extended(hashes, self._word[last_indices])
            yield starts, hashes
            extendable = np.flatnonzero(self._goes_on[last_indices])
            starts = starts[extendable]
            hashes = hashes[extendable]

    def counts(
        self, plan: _MiningPlan, candidates: CandidateFilter
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the name, hash and count of each distinct candidate, for each length from 0.

        Phrases are compared by their words, not their hashes. Every prefix of a frequent phrase is
        also frequent, so only candidates are extended.
        """
        langs = self._batch["lang"].cast(pa.large_string()).dictionary_encode()
        lang_ids, (_, first_indices) = langs.indices.to_numpy(), np.unique(
            langs.indices, return_index=True
        )
        names = langs.dictionary
        hashes = self._lang_hashes()[first_indices]
        starts = np.arange(len(self.owner))
        phrase_ids = lang_ids[self.owner].astype(np.int64)
        yield names, hashes, np.bincount(phrase_ids, minlength=len(names))

        for prefix_length in range(plan.max_words):
            last_indices = starts + prefix_length
            pairs, phrase_ids = distinct(
                phrase_ids * len(self._vocabulary) + self._word[last_indices]
            )
            prefix_ids, word_ids = np.divmod(pairs, len(self._vocabulary))
            hashes = self._extended(hashes[prefix_ids], word_ids)
            is_candidate = candidates.holds(plan.fingerprints(hashes))
            candidate_ids = np.flatnonzero(is_candidate)
            name_parts = names.take(prefix_ids[candidate_ids]), self._vocabulary.take(
                word_ids[candidate_ids]
            )
            names = pc.binary_join_element_wise(*name_parts, _string_scalar(" "))
            hashes = hashes[candidate_ids]
            yield names, hashes, np.bincount(phrase_ids)[candidate_ids]
            extendable = np.flatnonzero(
                self._goes_on[last_indices] & is_candidate[phrase_ids]
            )
            starts = starts[extendable]
            phrase_ids = np.cumsum(is_candidate)[phrase_ids[extendable]] - 1

    def _lang_hashes(self) -> np.ndarray:
        return self._batch["lang_hash"].to_numpy().view(np.uint64)

    def _extended(self, hashes: np.ndarray, word: np.ndarray) -> np.ndarray:
        return mix64(hashes * GOLDEN_RATIO_64 + self._word_hashes[word])


def _partition_phrase_keys(
    batches: Batches, plan: _MiningPlan, bits: int
) -> Iterator[Columns]:
    def compute_keys(batch: pa.RecordBatch) -> np.ndarray:
        phrases = _PhraseBatch(batch)
        shard_prefixes = (batch["shard"].to_numpy() << plan.fingerprint_bits)[
            phrases.owner
        ]
        by_length = phrases.hashes(plan.max_words)
        return np.concatenate(
            [
                shard_prefixes[starts] | plan.fingerprints(hashes)
                for starts, hashes in by_length
            ]
        )

    for lane, lane_batches in groupby(
        slice_batches(batches), lambda batch: batch["lane"][0].as_py()
    ):
        for keys in _concat_into_blocks(
            map(compute_keys, lane_batches), TASK_PHRASES // 2, np.concatenate
        ):
            yield _encode_key_packets(keys, lane, plan, bits)


def _repartition_keys(
    _: int, batches: Batches, plan: _MiningPlan, bits: int, step: int
) -> Iterator[Columns]:
    for lane, lane_batches in groupby(batches, lambda batch: batch["lane"][0].as_py()):
        for keys in _concat_into_blocks(
            map(_decode_key_packets, lane_batches), TASK_PHRASES // 2, np.concatenate
        ):
            yield _encode_key_packets(keys, lane >> step, plan, bits)


def _find_locally_frequent(
    _: int, batches: Batches, plan: _MiningPlan
) -> Iterator[Columns]:
    keys = np.concatenate([_decode_key_packets(batch) for batch in batches])
    keys.sort()
    frequent_keys = keys[_is_repeated(keys, plan.local_support - 1)]
    fingerprints = frequent_keys[find_runs(frequent_keys)[0]] % 2**plan.fingerprint_bits
    yield {
        "n_found": [len(fingerprints)],
        "gaps": encode_varints(np.diff(fingerprints, prepend=0)),
    }


def _encode_key_packets(
    keys: np.ndarray, lane: int, plan: _MiningPlan, bits: int
) -> Columns:
    """Delta-encode keys into one row per range, keeping at most `local_support` copies of each."""
    keys.sort()
    keys = keys[~_is_repeated(keys, plan.local_support)]
    ranges = keys >> (plan.fingerprint_bits - bits)
    starts = np.flatnonzero(np.diff(ranges, prepend=-1))
    deltas = np.diff(keys, prepend=0)
    deltas[starts] = keys[starts]
    packets = encode_varints(deltas, np.append(starts, len(keys)))
    return {
        "lane": np.full(len(starts), lane),
        "range": ranges[starts],
        "gaps": packets,
    }


def _decode_key_packets(packets: pa.RecordBatch) -> np.ndarray:
    """Decode the output of `_encode_key_packets`. Overflow in the cumulative sum is harmless."""
    totals = np.cumsum(decode_varints(packets["gaps"]))
    bounds = packet_bounds(packets["gaps"])
    return totals - np.repeat(np.append(0, totals)[bounds[:-1]], np.diff(bounds))


def _is_repeated(sorted_values: np.ndarray, min_preceding: int) -> np.ndarray:
    """Return a mask of the values preceded by at least `min_preceding` equal values."""
    mask = np.zeros(len(sorted_values), bool)
    shifted = sorted_values[min_preceding:]
    mask[min_preceding:] = shifted == sorted_values[: len(shifted)]
    return mask


def _compute_filter_bits(packet: pa.RecordBatch, n_words: int) -> Columns:
    word_indices, masks = CandidateFilter.places(_decode_key_packets(packet), n_words)
    return {"word": word_indices, "bits": masks}


def _count_partial(
    batches: Batches, plan: _MiningPlan, candidates: Callable[[], CandidateFilter]
) -> Iterator[Columns]:
    """Yield packets of newline-separated `names` and their partial `counts`, keyed by merge task."""
    for batch in slice_batches(batches, COUNT_BLOCK_BYTES):
        names, hashes, counts = zip(*_PhraseBatch(batch).counts(plan, candidates()))
        task_ids = (np.concatenate(hashes) % plan.n_tasks).astype(np.int64)
        order = argsort_by_shard(task_ids)
        starts, _ = find_runs(task_ids[order])
        bounds = np.append(starts, len(order))
        names_by_task = pa.LargeListArray.from_arrays(
            bounds, pa.concat_arrays(names).take(order)
        )
        yield {
            "shard": task_ids[order[starts]],
            "names": pc.binary_join(names_by_task, _string_scalar("\n")),
            "counts": encode_varints(np.concatenate(counts)[order], bounds),
        }


def _merge_counts(_: int, batches: Batches) -> Iterator[Columns]:
    def decode_counts(packets: pa.RecordBatch) -> pa.Table:
        names = pc.split_pattern(packets["names"], "\n").flatten()
        return pa.table({"name": names, "count": decode_varints(packets["counts"])})

    totals = []
    slices = slice_batches(batches, column="names")
    for block in _concat_into_blocks(map(decode_counts, slices), TASK_COUNTS, list):
        if totals and len(totals[0]) >= TASK_COUNTS:
            yield from map(columns_of, totals.pop().to_batches())
        groups = pa.concat_tables(totals + block).group_by("name", use_threads=False)
        totals = [
            groups.aggregate([("count", "sum")]).rename_columns({"count_sum": "count"})
        ]
    for table in totals:
        yield from map(columns_of, table.to_batches())


def _string_scalar(value: str) -> pa.Scalar:
    return pa.scalar(value, pa.large_string())


def _concat_into_blocks[Block](
    parts: Iterable[Sized], size: int, concat: Callable[[list], Block]
) -> Iterator[Block]:
    """Concatenate consecutive parts into blocks of about `size` rows."""
    buffer, n_buffered = [], 0
    for part in parts:
        buffer.append(part)
        n_buffered += len(part)
        if n_buffered >= size:
            block, buffer, n_buffered = concat(buffer), [], 0
            yield block
    if buffer:
        yield concat(buffer)
