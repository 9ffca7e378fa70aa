import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import table
from topicmood.kernels.arrays import to_lists
from topicmood.llm import pivot_index
from topicmood.llm.pivot_index import PivotIndex, deduplicate_embeddings

SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_links_have_no_false_positives_and_high_recall(spark, monkeypatch):
    monkeypatch.setattr(pivot_index, "BLOCK_VECTORS", 64)
    rng = np.random.default_rng(5)
    seeds = l2_normalize(rng.standard_normal((400, 64)))
    dense_cluster = make_vectors_at_cosine(
        np.tile(l2_normalize(rng.standard_normal(64)), (200, 1)), 0.999, rng
    )
    above_threshold = make_vectors_at_cosine(seeds[:300], 0.9001, rng)
    below_threshold = make_vectors_at_cosine(seeds[300:], 0.8999, rng)
    vectors = np.vstack([dense_cluster, seeds, above_threshold, below_threshold])
    scaled = vectors * rng.uniform(0.1, 10, (len(vectors), 1))

    actual = sorted(
        deduplicate_embeddings(
            table(spark, [*enumerate(scaled.tolist())], SCHEMA)
        ).collect()
    )
    n_links = np.array([row.n_links for row in actual])
    expected_links = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    assert (n_links <= expected_links).all() and n_links[
        200:
    ].sum() >= 0.95 * expected_links[200:].sum()
    assert {(row.n_links, row.component_id) for row in actual[:200]} == {(199, 0)}
    assert all(
        row.component_id == row.vec_id - 400 * row.n_links for row in actual[600:]
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


@pytest.mark.parametrize("n_vectors", [10**4, 10**7, 10**10])
def test_calibrated_recall_holds_on_unseen_pairs_at_any_scale(n_vectors):
    index = PivotIndex.calibrated(n_vectors, 96, threshold=0.9, recall=0.98)
    rng = np.random.default_rng(9)
    vectors = l2_normalize(rng.standard_normal((1000, 96)))
    pairs = vectors, make_vectors_at_cosine(vectors, 0.9, rng)
    is_candidate = [
        len({*left} & {*right}) >= index.min_shared
        and not {*left[: index.n_listed]}.isdisjoint(right[: index.n_listed])
        for left, right in zip(
            *(index.permutations(side, index.codebooks()) for side in pairs)
        )
    ]
    assert np.mean(is_candidate) >= 0.95


def make_anisotropic_vectors(directions, mean_cosine=0.6):
    shared_component = np.full((len(directions), 1), np.sqrt(mean_cosine))
    return np.hstack([shared_component, np.sqrt(1 - mean_cosine) * directions])


def test_posting_lists_stay_short_for_anisotropic_embeddings():
    def count_pairs_and_postings(n_vectors):
        vectors = make_anisotropic_vectors(
            l2_normalize(np.random.default_rng(2).standard_normal((n_vectors, 127)))
        )
        index = PivotIndex.fitted(
            vectors[: pivot_index.SAMPLE_VECTORS], n_vectors, 0.9, 0.98
        )
        permutations = [
            index.permutations(batch, index.codebooks())
            for batch in np.split(vectors, 20)
        ]
        sizes = np.bincount(np.vstack(permutations)[:, : index.n_listed].ravel())
        return np.array([sizes @ (sizes - 1) / 2, sizes.sum()])

    small_counts = count_pairs_and_postings(20_000)
    large_counts = count_pairs_and_postings(80_000)
    assert (large_counts <= 6 * small_counts).all() and large_counts[
        0
    ] < 0.4 * 80_000**2 / 2


def test_finds_links_among_anisotropic_embeddings(spark):
    rng = np.random.default_rng(3)
    directions = l2_normalize(rng.standard_normal((30_000, 63)))
    # With the shared component added, a cosine of 0.75 between directions becomes 0.9.
    vectors = make_anisotropic_vectors(
        np.vstack([make_vectors_at_cosine(directions[:500], 0.7501, rng), directions])
    )
    assert PivotIndex.fitted(vectors[-1000:], len(vectors), 0.9, 0.98).centre
    embeddings = pa.table(
        {"vec_id": np.arange(len(vectors)), "embedding": to_lists(vectors)}
    )
    duplicates_df = deduplicate_embeddings(spark.createDataFrame(embeddings)).filter(
        "vec_id BETWEEN 500 AND 999"
    )
    assert duplicates_df.filter("component_id = vec_id - 500").count() >= 0.95 * 500


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [10.0, 0.0, 0.0, 0.0]), (2, [9.0, 3.0, 3.0, 1.0])]
    assert sorted(deduplicate_embeddings(table(spark, rows, SCHEMA)).collect())[1] == (
        2,
        1,
        1,
        False,
    )


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        *((n, [1.0, 2.0]) for n in (22, 21, 21, 20, None)),
        (23, [1e300, 2e300]),
        (24, [1.0, 2.0, 0.0]),
        (25, [-1.0, -2.0]),
    ]
    actual = {
        row[0]: row[1:]
        for row in deduplicate_embeddings(table(spark, rows, SCHEMA)).collect()
    }
    singletons = {n: (0, n, True) for n in (*range(12), 24, 25, None)}
    assert actual == singletons | {n: (3, 20, n == 20) for n in (20, 21, 22, 23)}


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_embeddings(table(spark, [], SCHEMA)).collect() == []
