"""A k-nearest-neighbours (k-NN) classifier for document quality.

Each text is a bag of hashed terms: words and word shapes. Shapes distinguish prose from all-caps
text, lists and repetition in any language. Latent semantic analysis (LSA), fitted on a bounded
sample of labelled texts, reduces the TF-IDF vectors to a few dimensions. The sample's vectors are
broadcast, and each task computes exact cosine similarities against all of them in blocks, so
scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmood.llm.tasks import Columns, broadcast_model, columns_of, map_texts
from topicmood.llm.words import GOLDEN_RATIO_64, TokenizedTexts, counts_to_bounds, mix64
from topicmood.operators.grouped import extend_schema

# Maximum number of training examples. Bounds the data collected to the driver and broadcast.
MAX_EXAMPLES = 2**13
DIMENSIONS = 48
N_NEIGHBOURS = 15
GOOD_SCORE_THRESHOLD = 0.5

# Number of hash buckets for words, and separately for word shapes.
TERM_BUCKETS = 2**10
# Number of documents whose cosine similarities are held in memory at once.
BLOCK_ROWS = 2**7
# Neighbours are weighted by cosine similarity to this power, which down-weights distant ones.
SHARPNESS = 8


@dataclass(frozen=True)
class NeighbourClassifier:
    """A k-NN model: labelled unit vectors in LSA space, plus the IDF weights and projection."""

    idf: np.ndarray
    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        dimensions: int = DIMENSIONS,
        neighbours: int = N_NEIGHBOURS,
    ) -> NeighbourClassifier:
        """Fit on up to `max_examples` labelled documents, sampled by a hash of `doc_id`.

        `labels` has `doc_id` and `label` columns. Labels other than 0 and 1, and labels with no
        matching document, are ignored. Multiple labels for an id are averaged, and documents are
        deduplicated by id.
        """
        valid_labels = labels.filter(F.col("label").isin(0, 1)).groupBy("doc_id")
        valid_labels = valid_labels.agg(F.avg("label").alias("label"))
        matched_labels = valid_labels.join(
            documents.select("doc_id"), "doc_id", "left_semi"
        )
        sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            max_examples
        )
        texts = documents.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        schema = extend_schema(
            texts, ["doc_id", "label"], "terms array<smallint>, counts array<int>"
        )
        features = map_texts(texts, _sparse_term_counts, schema).groupBy(
            "doc_id", "label"
        )
        features = features.agg(F.min(F.struct("terms", "counts")).alias("bag"))
        sample = features.select("doc_id", "label", "bag.*").toArrow().sort_by("doc_id")

        counts = np.zeros((len(sample), 2 * TERM_BUCKETS), np.float32)
        terms = sample["terms"].combine_chunks()
        indices = terms.value_parent_indices().to_numpy(), terms.flatten().to_numpy()
        counts[indices] = pc.list_flatten(sample["counts"]).to_numpy()
        idf = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
        tfidf = _tf_idf(counts, idf.astype(np.float32))
        projection = _top_singular_vectors(tfidf, dimensions)
        examples = _l2_normalize((tfidf @ projection).astype(float))
        return cls(
            idf,
            projection.astype(float),
            examples,
            sample["label"].to_numpy(),
            neighbours,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `score` (0 to 1) and `predicted` (1 if the score is at least 0.5, else 0).

        The score depends only on `text`. All neighbours tied for k-th place vote. Null and empty
        texts score 0; any other text with no similar example scores 0.5. Existing `score` and
        `predicted` columns are replaced; other columns and duplicate rows are preserved. Long texts
        are not truncated, and empty input returns no rows.
        """
        get_model = broadcast_model(documents.sparkSession, self)

        def score_batch(batch: pa.RecordBatch) -> Columns:
            return {
                **columns_of(batch),
                "score": get_model().score_texts(batch["text"]),
            }

        df = documents.drop("score", "predicted")
        df = map_texts(df, score_batch, extend_schema(df, df.columns, "score double"))
        return df.withColumn(
            "predicted", (F.col("score") >= GOOD_SCORE_THRESHOLD).cast("int")
        )

    def keep_good(self, documents: DataFrame) -> DataFrame:
        """Filter to the rows that `score` would predict as good, leaving the schema unchanged."""
        get_model = broadcast_model(documents.sparkSession, self)

        def filter_batch(batch: pa.RecordBatch) -> Columns:
            return columns_of(
                batch.filter(
                    get_model().score_texts(batch["text"]) >= GOOD_SCORE_THRESHOLD
                )
            )

        return map_texts(documents, filter_batch, documents.schema)

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return the L2-normalised LSA embedding of each text."""
        return _l2_normalize(_tf_idf(term_counts(texts), self.idf) @ self.projection)

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        blocks = [
            texts.slice(start, BLOCK_ROWS) for start in range(0, len(texts), BLOCK_ROWS)
        ]
        scores = np.concatenate([self._vote(self.embed(block)) for block in blocks])
        has_words = (
            pc.binary_length(pc.ascii_trim_whitespace(texts)).fill_null(0).to_numpy()
            > 0
        )
        return scores * has_words

    def _vote(self, vectors: np.ndarray) -> np.ndarray:
        default_scores = np.full(len(vectors), 0.5)
        if not len(self.examples):
            return default_scores
        cosines = vectors @ self.examples.T
        kth_idx = max(len(self.examples) - self.neighbours, 0)
        kth_cosine = np.partition(cosines, kth_idx, axis=1)[:, [kth_idx]]
        row_idx, neighbour_idx = np.nonzero(
            cosines >= np.maximum(kth_cosine - 1e-12, 0)
        )
        weights = cosines[row_idx, neighbour_idx] ** SHARPNESS
        total_weight = np.bincount(row_idx, weights, len(vectors))
        positive_weight = np.bincount(
            row_idx, weights * self.labels[neighbour_idx], len(vectors)
        )
        return np.divide(
            positive_weight, total_weight, out=default_scores, where=total_weight > 0
        ).round(9)


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return one row per text: hashed word counts followed by hashed word-shape counts.

    A shape encodes the character classes of a word's first byte and last two bytes, its length
    bucket, and whether it ends a trigram seen earlier in the same text.
    """
    words = TokenizedTexts.of(texts)
    text_idx = words.owners
    fingerprints = words.fingerprints()
    data, offsets = words.raw()
    first, last = offsets[:-1], offsets[1:] - 1
    shapes = np.digitize(last - first, [1, 4]) * 2 + _is_repeated_word(
        words, fingerprints
    )
    byte_classes = _build_byte_class_table()
    for positions in (first, np.maximum(last - 1, first), last):
        shapes = shapes * 256 + byte_classes[data[positions]]

    def count_by_bucket(hashes: np.ndarray) -> np.ndarray:
        flat_idx = text_idx * TERM_BUCKETS + (hashes % np.uint64(TERM_BUCKETS)).astype(
            np.int64
        )
        return np.bincount(flat_idx, minlength=len(texts) * TERM_BUCKETS).reshape(
            -1, TERM_BUCKETS
        )

    return np.hstack(
        [
            count_by_bucket(fingerprints),
            count_by_bucket(mix64(shapes.astype(np.uint64))),
        ]
    )


def _is_repeated_word(words: TokenizedTexts, fingerprints: np.ndarray) -> np.ndarray:
    text_idx = words.owners
    trigrams = (
        np.roll(fingerprints, 2) * GOLDEN_RATIO_64 + np.roll(fingerprints, 1)
    ) * GOLDEN_RATIO_64 + fingerprints
    valid_idx = np.flatnonzero(np.arange(len(text_idx)) - words.bounds[text_idx] >= 2)
    _, first_idx = np.unique(
        (trigrams + text_idx.astype(np.uint64))[valid_idx], return_index=True
    )
    is_repeat = np.zeros(len(text_idx), bool)
    is_repeat[np.delete(valid_idx, first_idx)] = True
    return is_repeat


def _build_byte_class_table() -> np.ndarray:
    """Map each byte to a class: uppercase, digit or other letter. Punctuation maps to itself."""
    byte_classes = np.arange(256)
    for first, last in ("az", "AZ", "09"):
        byte_classes[ord(first) : ord(last) + 1] = ord(first)
    byte_classes[128:] = ord("a")
    return byte_classes


def _sparse_term_counts(batch: pa.RecordBatch) -> Columns:
    counts = term_counts(batch["text"])
    offsets, (rows, terms) = counts_to_bounds(
        np.count_nonzero(counts, axis=1)
    ), np.nonzero(counts)
    return {
        **columns_of(batch),
        "terms": pa.ListArray.from_arrays(offsets, terms),
        "counts": pa.ListArray.from_arrays(offsets, counts[rows, terms]),
    }


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _l2_normalize(np.sqrt(counts) * idf)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return np.divide(vectors, norms, out=vectors, where=norms > 0)


def _top_singular_vectors(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomised subspace iteration."""
    if not len(matrix):
        return np.zeros((matrix.shape[1], 0), matrix.dtype)
    shape = (matrix.shape[1], dimensions + 16)
    basis = np.random.default_rng(0).standard_normal(shape, matrix.dtype)
    for _ in range(4):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    rotation = np.linalg.svd(matrix @ basis, full_matrices=False).Vh
    return basis @ rotation[:dimensions].T
