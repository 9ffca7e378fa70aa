"""Tests for the memory a task uses while processing one part. All data is synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tests.compare import assert_same_rows
from tests.samples import table
from tests.test_tree_counts import make_random_vectors
from topicmood.kernels import overlap, terms, trees
from topicmood.kernels.packed import pack
from topicmood.operators import similarity
from topicmood.scales import BINARY


def measure_peak_bytes(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_naive_bayes_does_not_materialize_token_by_label_matrix():
    n_rows, length = 2000, 100
    words = np.random.default_rng(0).integers(50, size=(n_rows, length)).astype(str)
    documents = pa.table(
        {"text": [*map(" ".join, words)], "cell": np.arange(n_rows) % 5}
    )
    model = terms.count_terms(documents, ["cell"], ["text"], [], 1, 5)
    args = documents, model, {"text": ["text"]}, 5, [1.0], True
    assert (
        measure_peak_bytes(lambda: terms.naive_bayes_scores(*args))
        < 64 * n_rows * length
    )


def test_vectorization_materializes_one_feature_set_at_a_time():
    n_rows, length = 16_000, 20
    words = np.random.default_rng(0).integers(500, size=(n_rows, length)).astype(str)
    documents = pa.table({"text": [*map(" ".join, words)]})
    vocabulary = [
        {"block": "text", "term": str(n), "term_index": n, "idf": 0.5}
        for n in range(500)
    ]
    args = documents, pa.Table.from_pylist(vocabulary), dict.fromkeys("abcd", ["text"])
    assert (
        measure_peak_bytes(lambda: [*map(len, terms.vectorize_by_set(*args))])
        < 40 * n_rows * length
    )

    vectors = (
        next(terms.vectorize_by_set(*args)).select(["indices", "weights"]).to_pylist()
    )
    term_counts = (
        np.unique(term_ids, return_counts=True) for term_ids in words.astype(int)
    )
    assert vectors == [
        {"indices": [*indices], "weights": [*tf * 0.5]} for indices, tf in term_counts
    ]


def test_topics_with_large_quotas_are_searched_in_multiple_cohorts(spark, monkeypatch):
    rows = [
        {"row_id": n, "topic": f"t{n % 40}", "label": 1, "categories": "/a" * (n % 7)}
        for n in range(1000)
    ]
    train_df = table(spark, "binary_train", rows)
    monkeypatch.setattr(similarity, "TILE_ROWS", 400)

    def select_pool_rows():
        search = similarity.PoolSearch(train_df, BINARY, 0.4)
        return search.select(similarity.CandidatePool(train_df, BINARY)).collect()

    def best_rows_with_quota_check(tile, quotas, quality, best_rows=overlap.best_rows):
        assert sum(quotas["quota"].to_pylist()) <= 200
        return best_rows(tile, quotas, quality)

    expected = select_pool_rows()
    assert len(expected) >= 400
    monkeypatch.setattr(similarity, "COHORT_PICKS", 50)
    monkeypatch.setattr(overlap, "best_rows", best_rows_with_quota_check)
    assert_same_rows(select_pool_rows(), expected)


def test_count_labels_does_not_expand_packed_features_or_weights():
    vectors = make_random_vectors(8000, 500, 5, length=60)
    settings = trees.Settings(["topic"], [2], 5, 3)
    packed = pack(vectors, ["topic", "part_fold", "part"], [])
    upper_levels = trees.grow(vectors, settings).slice(0, 3)
    peak_bytes = measure_peak_bytes(
        lambda: trees.count_labels(packed, upper_levels, settings)
    )
    assert peak_bytes < 36 * packed["n_entries"][0].as_py()


def test_bucket_splits_are_evaluated_one_fold_at_a_time():
    vectors = make_random_vectors(4000, 8000, 5, length=60)
    tree_specs = [*map(trees.TreeSpec, (2, 4, 32))]
    packed = pack(vectors, ["topic", "part_fold", "part"], [])
    empty_nodes = trees.grow(vectors, trees.Settings(["topic"], [2], 5, 0)).slice(0, 0)

    def measure_shortlist_peak(folds):
        settings = trees.Settings(["topic"], folds, 5, 5, tree_specs)
        bucket = trees.count_labels(packed, empty_nodes, settings).slice(0, 1)
        return measure_peak_bytes(
            lambda: trees.shortlist(bucket, settings, at_root=True)
        )

    assert measure_shortlist_peak(range(2, 12)) < 1.5 * measure_shortlist_peak(
        range(2, 4)
    )
