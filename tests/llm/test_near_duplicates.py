import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_random_text,
    table,
    words_of,
)
from topicmood.llm import links, near_duplicates
from topicmood.llm.bag_minhash import ShingleBags
from topicmood.llm.near_duplicates import NearDuplicateDetector
from topicmood.runtime import ScratchSpace


def count_shingles(text, size=5):
    words = words_of((text or "").lower())
    return Counter(
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    )


def weighted_jaccard(left, right):
    return (left & right).total() / (left | right).total()


def brute_force_clusters(rows):
    bags = [
        (doc_id, count_shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left_bag), (right_id, right_bag) in combinations(bags, 2):
        if (
            not left_bag.keys().isdisjoint(right_bag)
            and weighted_jaccard(left_bag, right_bag) >= 0.8
        ):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return {doc_id: min(cluster) for doc_id, cluster in clusters.items()}


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ("a " * 10 + "b", "a " * 3 + "b"),
        ("a " * 700 + "b " * 9, "a " * 500 + "c"),
        ("a b", "b c"),
    ],
)
def test_minhash_collision_rate_approximates_weighted_jaccard(one, other):
    left_signature, right_signature = ShingleBags.of(
        pa.array([one, other]), 1
    ).signatures(4096)
    expected = weighted_jaccard(count_shingles(one, 1), count_shingles(other, 1))
    assert np.mean(left_signature == right_signature) == pytest.approx(
        expected, abs=0.03
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [
        None,
        "x",
        "a " * 300,
        *(make_random_text(n, 10 * n, vocabulary=3) for n in range(200)),
    ]
    batch_signatures = ShingleBags.of(pa.array(texts), 5).signatures(125)
    for text, signature in zip(texts[:30], batch_signatures):
        assert (
            ShingleBags.of(pa.array([text], pa.string()), 5).signatures(125)
            == signature
        ).all()


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 16)
    words = make_random_text(2, 400).split()
    rows = [
        # Near the similarity threshold: most pairs are similar, but only some qualify as matches.
        *(
            (n, apply_random_edits(make_random_text(1, 150), n, 2 + n % 3))
            for n in range(60)
        ),
        # A transitive chain of matches whose first and last documents do not overlap.
        *((200 - n, " ".join(words[8 * n : 8 * n + 100])) for n in range(30)),
        *((300 + n, make_random_text(3, 50)) for n in range(20)),
        (400, "tick " * 100 + make_random_text(4, 20)),
        (401, "tick " * 20 + make_random_text(4, 20)),
        (402, make_random_text(5, 30_000)),
        (403, apply_random_edits(make_random_text(5, 30_000), 0, 200).upper()),
        (404, make_random_text(6, 14)),
        (405, make_random_text(6, 12)),
        *EDGE_CASE_ROWS,
    ]
    actual = NearDuplicateDetector().groups(table(spark, rows)).collect()
    clusters = {row.doc_id: row.component_id for row in actual}
    assert clusters == brute_force_clusters(rows) and len(actual) == len(clusters)
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)
    assert 1 < len({clusters[n] for n in range(60)}) < 55
    assert [clusters[n] for n in (200, 401, 403, 405)] == [171, 401, 402, 404]


def test_drop_keeps_one_row_per_cluster_with_all_columns(spark):
    deduplicated_df = NearDuplicateDetector().drop(
        table(
            spark,
            [
                (2, make_random_text(0, 50)),
                (1, make_random_text(0, 51)),
                *EDGE_CASE_ROWS,
            ],
        )
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    expected = [1, 9001, 9004, 9005, 9006, None]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert NearDuplicateDetector().drop(table(spark, [])).collect() == []


def test_connected_components_contracts_graph_too_large_for_one_task(
    spark, monkeypatch
):
    monkeypatch.setattr(links, "TASK_LINKS", 60)
    edges = [
        *((n + 1, n) for n in range(99)),
        *((500, n) for n in range(200, 300)),
        (7000, 7000),
    ]
    with ScratchSpace(spark) as scratch:
        edges_df = spark.createDataFrame(edges, "one long, other long")
        components = dict(links.connected_components(edges_df, scratch).collect())
    star_component = dict.fromkeys([500, *range(200, 300)], 200)
    assert components == {**dict.fromkeys(range(100), 0), **star_component, 7000: 7000}
