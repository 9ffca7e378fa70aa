"""Score texts with an unpruned trigram model that retains every n-gram of its training corpus.

The model is a folder of Elias-Fano tries whose number grows with the corpus. It is never broadcast
or collected: each token is shuffled to a task that memory-maps the trie for its shard, and per-text
score sums are shuffled back. Both shuffles use routes with bounded fan-out.

The output has one row per input row, so duplicate rows are each counted and a null `doc_id` is
preserved. A null or empty text consists of just the end token, and long texts are never truncated.
Columns other than `doc_id` and `text` are ignored, and empty input produces empty output. Without
training texts, every word is unknown and all scores are 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmood.kernels.arrays import find_runs
from topicmood.llm.lexicon import Lexicon, make_response_route, to_blocks
from topicmood.llm.ngram_trie import QUANTIZATION_STEPS, UNKNOWN_ID, Trie, Unigrams
from topicmood.llm.packets import (
    aggregate_packed_counts,
    sort_with_indices,
    decode_varints,
)
from topicmood.llm.routes import Elements, ShuffleRoute, hash_bucket, rebalance_by_shard
from topicmood.llm.tasks import (
    Batches,
    Columns,
    split_by_shard,
    map_batches,
    map_rows,
    map_shards,
    compute_shard_count,
)
from topicmood.llm.words import counts_to_bounds, counts_to_group_ids, slice_batches
from topicmood.operators.grouped import apply_cogrouped
from topicmood.runtime import ScratchSpace, make_scratch_path, stash
from topicmood.sources.files import HadoopFolder

# Target number of training tokens per trie, and of tries built per task.
SHARD_TOKENS = 2**20
SHARDS_PER_TASK = 3

# Approximate bytes of word ids per lookup batch.
_LOOKUP_BATCH_BYTES = 2**20
_SORT_BUCKETS = 2**30
_TRIGRAM_COLUMNS = ("word", "previous", "earlier")
_SCORES_SCHEMA = (
    "doc_id bigint, is_training boolean, n_tokens bigint, n_known bigint, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class TrigramModel:
    """A lexicon and `n_shards` tries, stored in `folder` with a total size of `n_bytes`."""

    lexicon: Lexicon
    folder: str
    n_shards: int
    n_bytes: int

    @classmethod
    def fit(cls, documents: DataFrame) -> TrigramModel:
        """Train on all of `documents`. The model is written to the shared folder."""
        with ScratchSpace(documents.sparkSession) as scratch:
            return cls._of(*_encode(documents, F.lit(True), scratch))

    @classmethod
    def fit_and_score(
        cls, documents: DataFrame, is_training: Column
    ) -> tuple[TrigramModel, DataFrame]:
        """Train on the `is_training` documents and `score` all of them, reading the texts once."""
        with ScratchSpace(documents.sparkSession) as scratch:
            lexicon, blocks = _encode(documents, is_training, scratch)
            model = cls._of(lexicon, blocks)
            return model, model._score(blocks)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each document's log10 probability as `score`, along with its `perplexity`.

        `base_score` is the log10 probability under the unigram model. `n_tokens` counts the words
        plus the end token, and `n_known` counts the tokens seen in training.
        """
        with ScratchSpace(documents.sparkSession) as scratch:
            return self._score(
                _encode(documents, F.lit(False), scratch, self.lexicon)[1]
            )

    @classmethod
    def _of(cls, lexicon: Lexicon, blocks: DataFrame) -> TrigramModel:
        spark = blocks.sparkSession
        folder = HadoopFolder(spark, make_scratch_path(spark, "trigrams")).uri()
        n_shards = compute_shard_count(spark, lexicon.unigrams.n_tokens, SHARD_TOKENS)
        route = ShuffleRoute.to(
            n_shards,
            partial(_get_shard_ids, n_shards=n_shards),
            (*_TRIGRAM_COLUMNS, "counts"),
        )
        texts = blocks.select("tokens", "lengths", "is_training")
        trigram_counts = map_rows(
            texts, partial(_count_trigrams, route=route), route.schema
        )
        # Add an empty packet per shard so every shard writes a file and a missing one is an error.
        empty_columns = [f"X'' AS {name}" for name in (*_TRIGRAM_COLUMNS, "counts")]
        trigram_counts = route.deliver(trigram_counts).union(
            spark.range(n_shards).selectExpr("id", *empty_columns)
        )
        build_trie = partial(_build_trie, folder=folder, unigrams=lexicon.unigrams)
        n_tasks = compute_shard_count(spark, n_shards, SHARDS_PER_TASK)
        trie_sizes = stash(
            map_shards(trigram_counts, n_tasks, build_trie, "n_bytes bigint")
        )
        return cls(
            lexicon, folder, n_shards, trie_sizes.agg(F.sum("n_bytes")).first()[0]
        )

    def _score(self, blocks: DataFrame) -> DataFrame:
        partitioner = partial(_get_shard_ids, n_shards=self.n_shards)
        request_route = ShuffleRoute.to(
            self.n_shards, partitioner, _TRIGRAM_COLUMNS, ("blocks", "texts")
        )
        response_route = make_response_route(blocks, ("steps",), "texts")
        texts = blocks.select("block", "tokens", "lengths")
        requests = request_route.deliver(
            map_rows(
                texts,
                partial(_send_lookup_requests, route=request_route),
                request_route.schema,
            )
        )
        unigrams = self.lexicon.unigrams
        serve_lookups = partial(
            _serve_lookup_requests,
            folder=self.folder,
            unigrams=unigrams,
            out=request_route,
            back=response_route,
        )
        # Any task can memory-map any trie, so Spark is free to split a skewed shard's requests.
        responses = map_batches(
            rebalance_by_shard(requests), serve_lookups, response_route.schema
        )
        responses = response_route.deliver(responses).withColumnRenamed(
            "shard", "block"
        )
        sum_scores = partial(_sum_lookup_scores, route=response_route)
        scores = apply_cogrouped(
            blocks.drop("tokens"), responses, ["block"], sum_scores, _SCORES_SCHEMA
        )
        return stash(scores).withColumn(
            "perplexity", F.expr("pow(10, -score / n_tokens)")
        )


def _encode(
    documents: DataFrame,
    is_training: Column,
    scratch: ScratchSpace,
    lexicon: Lexicon | None = None,
) -> tuple[Lexicon, DataFrame]:
    blocks = scratch.stash(to_blocks(documents, is_training))
    lexicon = lexicon or Lexicon.count(blocks)
    encoded = scratch.stash(lexicon.encode(blocks))
    scratch.release(blocks)
    return lexicon, encoded


def _extract_trigrams(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return one row per token with its two preceding tokens, and the length of each text.

    The first token of a text is preceded by another text's end token. The position before that is
    masked with `UNKNOWN_ID`.
    """
    word_ids = decode_varints(block["tokens"])
    lengths = block["lengths"][0].values.to_numpy()
    word_ids = word_ids.astype(np.min_scalar_type(word_ids.max()))
    trigrams = np.stack([word_ids, np.roll(word_ids, 1), np.roll(word_ids, 2)], axis=1)
    trigrams[counts_to_bounds(lengths)[:-1], 2] = UNKNOWN_ID
    return trigrams, lengths


def _get_shard_ids(grams: Elements, n_shards: int) -> np.ndarray:
    return hash_bucket([grams["word"], grams["previous"]], n_shards)


def _get_trie_path(folder: str, shard: int) -> str:
    return f"{folder}/{shard}.trie"


def _count_trigrams(block: pa.RecordBatch, route: ShuffleRoute) -> Columns:
    trigrams, lengths = _extract_trigrams(block)
    is_training = np.repeat(block["is_training"][0].values.to_numpy(False), lengths)
    trigrams = trigrams.compress(is_training, axis=0)
    # Sort by hash to group equal trigrams. The few runs split by collisions are merged later.
    _, order = sort_with_indices(hash_bucket([*trigrams.T], _SORT_BUCKETS))
    trigrams = trigrams.take(order, axis=0)
    starts, _ = find_runs(*trigrams.T)
    columns = dict(zip(_TRIGRAM_COLUMNS, trigrams.take(starts, axis=0).T))
    return route.send({**columns, "counts": np.diff(starts, append=len(order))})


def _build_trie(
    shard: int, packets: Batches, folder: str, unigrams: Unigrams
) -> Iterator[Columns]:
    trie = Trie.of(unigrams, *aggregate_packed_counts(packets, _TRIGRAM_COLUMNS))
    yield {"n_bytes": [trie.save(_get_trie_path(folder, shard))]}


def _send_lookup_requests(block: pa.RecordBatch, route: ShuffleRoute) -> Columns:
    trigrams, lengths = _extract_trigrams(block)
    block_ids = np.broadcast_to(block["block"].to_numpy(), len(trigrams))
    return route.send(
        {
            **dict(zip(_TRIGRAM_COLUMNS, trigrams.T)),
            "blocks": block_ids,
            "texts": counts_to_group_ids(lengths),
        }
    )


def _serve_lookup_requests(
    questions: Batches,
    folder: str,
    unigrams: Unigrams,
    out: ShuffleRoute,
    back: ShuffleRoute,
) -> Iterator[Columns]:
    for shard, batches in split_by_shard(questions):
        trie = Trie.open(_get_trie_path(folder, shard))
        for batch in slice_batches(batches, _LOOKUP_BATCH_BYTES, "word"):
            requests = out.read(batch)
            quantized_scores = trie.steps(
                unigrams, *(requests[name] for name in _TRIGRAM_COLUMNS)
            )
            starts, _ = find_runs(requests["blocks"], requests["texts"])
            sums = np.add.reduceat(quantized_scores, starts)
            tags = {name: requests[name][starts] for name in out.tags}
            yield back.send({**tags, "steps": sums << 1 ^ sums >> 63})


def _sum_lookup_scores(
    block: pa.Table, answers: pa.Table, route: ShuffleRoute
) -> pa.Table:
    responses = route.read(answers)
    zigzag_sums = responses["steps"]
    quantized_scores = np.bincount(
        responses["texts"], zigzag_sums >> 1 ^ -(zigzag_sums & 1)
    )
    list_columns = ("doc_ids", "is_training", "lengths", "n_known", "base_scores")
    output_columns = (
        "doc_id",
        "is_training",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    return pa.table(
        [
            *(block[name][0].values for name in list_columns),
            quantized_scores / QUANTIZATION_STEPS,
        ],
        output_columns,
    )
