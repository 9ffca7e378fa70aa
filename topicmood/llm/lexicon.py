"""Count a corpus's words exactly and encode texts as word ids, without broadcasting a vocabulary.

Texts are grouped into *blocks*, each with its own small dictionary. Only those dictionaries are
shuffled to the lexicon shards and back, so a frequent word is sent once per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmood.kernels.arrays import concat_ranges
from topicmood.llm.ngram_trie import END_ID, UNKNOWN_ID, Unigrams
from topicmood.llm.packets import (
    aggregate_packed_counts,
    encode_varints,
    packet_bounds,
    scatter,
    argsort_by_shard,
    decode_varints,
)
from topicmood.llm.routes import Elements, ShuffleRoute, hash_bucket
from topicmood.llm.tasks import (
    Batches,
    Columns,
    columns_of,
    map_rows,
    map_shards,
    map_texts,
    compute_shard_count,
)
from topicmood.llm.words import (
    TokenizedTexts,
    counts_to_bounds,
    counts_to_group_ids,
    slice_batches,
)
from topicmood.operators.grouped import apply_cogrouped
from topicmood.runtime import stash

BLOCK_BYTES = 6 * 2**20
# Target number of block dictionary entries per task.
SHARD_WORDS = 2**20
# Words whose counts are within about 2% share a frequency band, giving at most 2,049 bands.
BANDS_PER_DOUBLING = 32

# Fingerprint reserved for the end-of-text token.
_END_FINGERPRINT = 0
_TEXTS_SCHEMA = (
    "doc_ids array<bigint>, is_training array<boolean>, lengths array<bigint>"
)


def to_blocks(documents: DataFrame, is_training: Column) -> DataFrame:
    """Tokenize documents into one row per `block` of texts.

    Block ids are non-deterministic, so materialise the result before using it.

    `tokens` are indices into `words`, the block's distinct 63-bit word fingerprints, and `counts`
    holds each word's frequency in the block's training texts. A text's tokens are its words, with
    ASCII letters lowercased, followed by an end token.
    """
    rows = documents.select(
        "doc_id", "text", is_training.eqNullSafe(True).alias("is_training")
    )
    schema = (
        f"{_TEXTS_SCHEMA}, tokens binary, words binary, counts binary, n_words bigint"
    )
    blocks = map_texts(rows, _tokenize, schema, BLOCK_BYTES)
    return blocks.withColumn("block", F.monotonically_increasing_id())


def make_response_route(
    blocks: DataFrame, columns: tuple[str, ...], tag: str
) -> ShuffleRoute:
    """Create the route that returns responses to the materialised `blocks` that requested them."""
    return ShuffleRoute.to(
        blocks.count(), itemgetter("blocks"), columns, ("blocks", tag)
    )


@dataclass(frozen=True)
class Lexicon:
    """The training vocabulary with counts and ids. Ids start at `END_ID`, most frequent band first.

    `table` has one row per `shard` and `band`, whose `words` have consecutive ids from `first_id`.
    """

    table: DataFrame
    n_shards: int
    unigrams: Unigrams

    @classmethod
    def count(cls, blocks: DataFrame) -> Lexicon:
        n_shards = _estimate_task_count(blocks)
        route = ShuffleRoute.to(
            n_shards, partial(_get_shard_ids, n_shards=n_shards), ("words", "counts")
        )
        partition_counts = partial(_partition_word_counts, route=route)
        shuffled = route.deliver(
            map_rows(blocks.select("words", "counts"), partition_counts, route.schema)
        )
        schema = "shard int, band int, words binary, counts binary, n_words bigint, n_tokens bigint"
        table = stash(map_shards(shuffled, n_shards, _count_shard, schema))

        band_totals = sorted(table.groupBy("band").sum("n_words", "n_tokens").collect())
        bands, n_words, n_tokens = np.array(band_totals, np.int64).reshape(-1, 3).T
        first_ids = END_ID + counts_to_bounds(n_words)[:-1]
        unigrams = Unigrams(
            np.append(UNKNOWN_ID, first_ids),
            np.append(0, n_tokens / n_words),
            int(n_tokens.sum()),
            int(n_words.sum()),
        )
        band_offsets_sql = ", ".join(
            f"{band}, {offset}L" for band, offset in [(-1, 0), *zip(bands, first_ids)]
        )
        running_total = F.sum("n_words").over(
            Window.partitionBy("band").orderBy("shard")
        )
        first_id = (
            F.expr(f"map({band_offsets_sql})[band] - n_words") + running_total
        ).alias("first_id")
        with_ids = table.join(
            table.select("shard", "band", first_id), ["shard", "band"]
        )
        return cls(
            with_ids.select("shard", "first_id", "words", "counts"), n_shards, unigrams
        )

    def encode(self, blocks: DataFrame) -> DataFrame:
        """Replace `tokens` with word ids, and add each text's `n_known` and `base_scores`."""
        # Replicate the shards to spread the load when the input is much larger than the lexicon's corpus.
        n_replicas = max(_estimate_task_count(blocks) // self.n_shards, 1)
        n_tasks = self.n_shards * n_replicas
        partitioner = partial(
            _get_replica_ids, n_shards=self.n_shards, copies=n_replicas
        )
        request_route = ShuffleRoute.to(n_tasks, partitioner, ("words",), ("blocks",))
        response_route = make_response_route(blocks, ("ids", "frequencies"), "origins")
        send_lookups = partial(_send_word_lookups, route=request_route)
        requests = request_route.deliver(
            map_rows(
                blocks.select("block", "words"), send_lookups, request_route.schema
            )
        )
        replica_ids_sql = (
            f"sequence(shard * {n_replicas}L, shard * {n_replicas}L + {n_replicas - 1})"
        )
        combined = self.table.withColumn(
            "shard", F.explode(F.expr(replica_ids_sql))
        ).unionByName(requests, True)
        serve_lookups = partial(
            _serve_word_lookups, out=request_route, back=response_route
        )
        responses = map_shards(
            combined, n_tasks, serve_lookups, response_route.schema, order=["blocks"]
        )
        responses = response_route.deliver(responses).withColumnRenamed(
            "shard", "block"
        )

        remap_ids = partial(
            _remap_token_ids,
            route=response_route,
            n_shards=self.n_shards,
            unigrams=self.unigrams,
        )
        encoded_fields = (
            "tokens binary, n_known array<bigint>, base_scores array<double>"
        )
        schema = f"block bigint, {_TEXTS_SCHEMA}, {encoded_fields}"
        return apply_cogrouped(
            blocks.drop("counts"), responses, ["block"], remap_ids, schema, n_tasks
        )


def _estimate_task_count(blocks: DataFrame) -> int:
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    return compute_shard_count(blocks.sparkSession, n_words, SHARD_WORDS)


def _tokenize(batch: pa.RecordBatch) -> Columns:
    words = TokenizedTexts.of(pc.ascii_lower(batch["text"]))
    fingerprints = (words.fingerprints() >> np.uint64(1)).view(np.int64)
    encoded = pa.array(
        np.insert(fingerprints, words.bounds[1:], _END_FINGERPRINT)
    ).dictionary_encode()
    tokens = encoded.indices.to_numpy()
    lengths = words.counts + 1
    is_training = np.repeat(
        batch["is_training"].to_numpy(zero_copy_only=False), lengths
    )
    return {
        "doc_ids": _to_single_list(batch["doc_id"]),
        "is_training": _to_single_list(batch["is_training"]),
        "lengths": _to_single_list(lengths),
        "tokens": encode_varints(tokens),
        "words": encode_varints(encoded.dictionary.to_numpy()),
        "counts": encode_varints(
            np.bincount(tokens[is_training], minlength=len(encoded.dictionary))
        ),
        "n_words": [len(encoded.dictionary)],
    }


def _get_shard_ids(entries: Elements, n_shards: int) -> np.ndarray:
    return entries["words"] % n_shards


def _get_replica_ids(entries: Elements, n_shards: int, copies: int) -> np.ndarray:
    return _get_shard_ids(entries, n_shards) * copies + hash_bucket(
        [entries["blocks"]], copies
    )


def _partition_word_counts(block: pa.RecordBatch, route: ShuffleRoute) -> Columns:
    words = decode_varints(block["words"])
    counts = decode_varints(block["counts"])
    return route.send({"words": words[counts > 0], "counts": counts[counts > 0]})


def _count_shard(shard: int, packets: Batches) -> Iterator[Columns]:
    words, counts = aggregate_packed_counts(packets, ["words"])
    frequency_bands = np.ceil((64 - np.log2(counts)) * BANDS_PER_DOUBLING).astype(
        np.int64
    )
    bands = np.where(words == _END_FINGERPRINT, 0, frequency_bands)
    rows = scatter(bands, words=words, counts=counts)
    yield {
        **rows,
        "shard": np.full(len(rows["shard"]), shard),
        "band": rows["shard"],
        "n_words": np.bincount(bands)[rows["shard"]],
        "n_tokens": np.bincount(bands, counts)[rows["shard"]],
    }


def _send_word_lookups(block: pa.RecordBatch, route: ShuffleRoute) -> Columns:
    words = decode_varints(block["words"])
    block_ids = np.broadcast_to(block["block"].to_numpy(), len(words))
    return route.send({"words": words, "blocks": block_ids})


def _serve_word_lookups(
    shard: int, rows: Batches, out: ShuffleRoute, back: ShuffleRoute
) -> Iterator[Columns]:
    """Look up the id and count of each requested word.

    The shard's lexicon rows have a null `blocks` value and must come before the requests.
    """
    # A sentinel that sorts after all words keeps the binary search for unknown words in bounds.
    entries = [np.array([[2**63 - 1], [UNKNOWN_ID], [0]])]
    for batch in slice_batches(rows, BLOCK_BYTES, "words"):
        n_lexicon_rows = batch["blocks"].null_count
        lexicon_rows = batch.slice(0, n_lexicon_rows)
        requests = batch.slice(n_lexicon_rows)
        if len(lexicon_rows):
            ids = concat_ranges(
                lexicon_rows["first_id"].to_numpy(),
                np.diff(packet_bounds(lexicon_rows["words"])),
            )
            entries.append(
                np.stack(
                    [
                        decode_varints(lexicon_rows["words"]),
                        ids,
                        decode_varints(lexicon_rows["counts"]),
                    ]
                )
            )
        if not len(requests):
            continue
        if len(entries) > 1:
            table = np.hstack(entries)
            entries = [table.take(np.argsort(table[0]), axis=1)]
        vocabulary, ids, counts = entries[0]
        words, block_ids = out.read(requests).values()
        indices = np.searchsorted(vocabulary, words)
        indices[vocabulary[indices] != words] = -1
        tags = {"blocks": block_ids, "origins": np.broadcast_to(shard, len(indices))}
        yield back.send({**tags, "ids": ids[indices], "frequencies": counts[indices]})


def _remap_token_ids(
    block: pa.Table,
    answers: pa.Table,
    route: ShuffleRoute,
    n_shards: int,
    unigrams: Unigrams,
) -> pa.Table:
    responses = route.read(answers)
    inverse_order = np.argsort(
        argsort_by_shard(decode_varints(block["words"]) % n_shards)
    )
    response_indices = argsort_by_shard(responses["origins"])[inverse_order]
    ids = responses["ids"][response_indices]
    counts = responses["frequencies"][response_indices]
    tokens = decode_varints(block["tokens"])
    text_indices = counts_to_group_ids(block["lengths"][0].values.to_numpy())
    unigram_log_probs = np.log10(unigrams.probability(counts))
    results = {
        "tokens": encode_varints(ids[tokens]),
        "n_known": _to_single_list(np.bincount(text_indices, (counts > 0)[tokens])),
        "base_scores": _to_single_list(
            np.bincount(text_indices, unigram_log_probs[tokens])
        ),
    }
    return pa.table({**columns_of(block), **results})


def _to_single_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)
