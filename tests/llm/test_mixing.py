import random
from collections import Counter
from math import log, log2

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.texts import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, table, words_of
from topicmood.llm import mixing
from topicmood.llm.mixing import CorpusMix

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["", "Zebra", "hot", "hot", "hot", "small", "é", None]
ROWS = [
    *(
        (n, "w " * random.Random(n).choice([2, 9, 40, 300]), SOURCES[n % 8])
        for n in range(2400)
    ),
    (5000, "long " * 30_000, "hot"),
    (5001, None, "without words"),
    *((doc_id, text, "odd") for doc_id, text in EDGE_CASE_ROWS),
]


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        budget, uncapped_names = (
            1.5 * sizes.total() - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        words_per_weight = budget / sum(weights[name] for name in uncapped_names)
        targets = {name: words_per_weight * weights[name] for name in uncapped_names}
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped_names
            if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@pytest.fixture(scope="module")
def mixed(spark):
    mix = CorpusMix(table(spark, ROWS, SCHEMA))
    sample_df = mix.draw(mix.cyclic_weights([5, 2, 1]), share=1.5)
    return sample_df.collect(), mix.apply(sample_df).collect()


def test_each_source_is_within_half_a_document_of_target(mixed):
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len(words_of(text))
    assert len(mixed[0]) == len(ROWS)
    for source, target in reference_targets(sizes).items():
        rows = [row for row in mixed[0] if row.source == source]
        assert (rows[0].source_size, rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        assert sum(row.inclusion * row.size for row in rows) == pytest.approx(
            target % (sizes[source] or 1)
        )
        assert all(row.taken == row.copies * row.size <= 2 * row.size for row in rows)


def test_sample_is_prefix_of_rank_order(mixed):
    rows = sorted(
        (row for row in mixed[0] if row.source == "hot"), key=lambda row: row.rank
    )
    copies = [row.copies for row in rows]
    assert copies == sorted(copies, reverse=True) and copies[0] == copies[-1] + 1


def reference_inclusion_probabilities(sizes, sample_words):
    """Return probabilities proportional to priority and capped at 1, scaled by bisection."""
    priorities = [2 ** (round(log2(size)) / 4) for size in sizes]
    low, high = 0.0, 1.0
    for _ in range(60):
        scale = (low + high) / 2
        probs = [min(scale * priority, 1) for priority in priorities]
        expected_words = sum(prob * size for prob, size in zip(probs, sizes))
        low, high = (scale, high) if expected_words < sample_words else (low, scale)
    return probs


def reference_random_odds(row_hash):
    """Return deterministic pseudo-random odds for a row, reproducing Spark's `xxhash64`.

    Spark seeds each argument's hash with the hash of the preceding arguments, starting from 42.
    """
    hashed = xxhash.xxh64_intdigest(bytes(4), xxhash.xxh64_intdigest(row_hash, 42))
    uniform = ((hashed >> 12) + 0.5) / 2**52
    return uniform / (1 - uniform)


def test_sample_matches_reference_pareto_sampling(spark):
    mix = CorpusMix(table(spark, ROWS, SCHEMA))
    sample_rows = mix.draw(mix.cyclic_weights([5, 2, 1]), share=0.7).collect()
    sampled_sources = {row.source for row in sample_rows if 0 < row.inclusion < 1} - {
        "odd"
    }
    assert len(sampled_sources) > 1
    for source in sampled_sources:
        rows = [row for row in sample_rows if row.source == source]
        full_copies, remaining_words = divmod(rows[0].target, rows[0].source_size)
        ranked = []
        for row, prob in zip(
            rows,
            reference_inclusion_probabilities(
                [row.size for row in rows], remaining_words
            ),
        ):
            odds_ratio = reference_random_odds(row.identity) * (1 - prob) / prob
            assert row.inclusion == pytest.approx(prob)
            assert prob == 1 or row.rank == pytest.approx(log(odds_ratio), abs=1e-6)
            ranked.append((odds_ratio, row.identity, row))
        for *_, row in sorted(ranked):
            assert row.copies == full_copies + (row.size / 2 <= remaining_words)
            remaining_words -= row.size


def test_apply_replicates_rows_with_all_columns(mixed):
    sample_rows, documents = mixed
    expected = Counter(row.doc_id for row in sample_rows for _ in range(row.copies))
    assert Counter(row.doc_id for row in documents) == expected
    assert {row[3:] for row in documents} == {("extra",) * len(CONFLICTING_COLUMNS)}


def test_sample_is_independent_of_partitioning_and_bin_count(spark, mixed, monkeypatch):
    monkeypatch.setattr(mixing, "RANK_BINS", 1)
    mix = CorpusMix(table(spark, ROWS[::-1], SCHEMA).repartition(3))
    sample_df = mix.draw(mix.cyclic_weights([5, 2, 1]), share=1.5)
    assert Counter(sample_df.collect()) == Counter(mixed[0])


def test_sampling_rate_is_proportional_to_priority(spark):
    documents_df = spark.range(9000).selectExpr(
        "id AS doc_id", "'w' AS text", "'s' AS source"
    )
    mix = CorpusMix(documents_df, priority=F.expr("array(1, 4, 64)[int(doc_id % 3)]"))
    sample_df = mix.draw(
        spark.createDataFrame([("s", 1)], ["source", "weight"]), share=2 / 3
    )
    rates = sample_df.groupBy("inclusion").avg("copies").orderBy("inclusion").collect()
    assert [row[0] for row in rates] == pytest.approx([0.2, 0.8, 1])
    assert [row[1] for row in rates] == pytest.approx([0.2, 0.8, 1], abs=0.02)


def test_empty_input_returns_no_rows(spark):
    mix = CorpusMix(table(spark, [], SCHEMA))
    assert mix.apply(mix.draw(mix.cyclic_weights([1]))).collect() == []
