"""Tests for regression on split topics, solved per subset of folds or in multiple passes."""

import random

import numpy as np
import pyarrow as pa
import pytest
from topicmood.kernels.packed import pack, unpack
from topicmood.operators import parts
from topicmood.operators.features import FeatureConfig
from topicmood.operators.training import TrainingSet
from topicmood.scales import BINARY, ORDINAL


def make_wide_topics(spark, topics, n_words):
    """Build a synthetic training set with random words and labels."""
    rng = random.Random(0)
    words = [f"w{n}" for n in range(n_words)]
    rows = [
        (topic, n, n % 2 + 1, rng.randrange(2), rng.choices(words, k=n_words // 10))
        for topic in topics
        for n in range(240)
    ]
    schema = "topic string, id int, fold int, label int, text array<string>"
    documents_df = spark.createDataFrame(rows, schema)
    return TrainingSet(documents_df, BINARY, FeatureConfig(sets=("text",)), folds=2)


def make_weighted_vectors(n_rows, length):
    """Build synthetic sparse vectors over 5,000 features, each with a distinct fixed weight."""
    rng = np.random.default_rng(0)
    idf = rng.random(5000)
    indices = rng.integers(5000, size=(n_rows, length))
    constants = {
        "topic": "t",
        "feature_set": "text",
        "fold": 1,
        "label": 1,
        "n_features": 5000,
    }
    list_columns = {
        "indices": [*map(np.unique, indices)],
        "weights": [idf[np.unique(row)] for row in indices],
    }
    return pa.table(
        {name: [value] * n_rows for name, value in constants.items()} | list_columns
    )


@pytest.mark.parametrize("length", [0, 1, 30])
def test_pack_unpack_round_trip_is_lossless(length):
    vectors = pa.concat_tables(
        make_weighted_vectors(n_rows, length) for n_rows in (100, 30)
    )
    expected = vectors.drop_columns(["topic", "feature_set"]).to_pylist()
    assert unpack(pack(vectors, ["topic"], [])).to_pylist() == expected


def test_packed_part_uses_under_three_bytes_per_entry():
    (packed,) = pack(make_weighted_vectors(10_000, 20), ["topic"], []).to_pylist()
    assert len(packed["vectors"]) < 3 * packed["n_entries"]
