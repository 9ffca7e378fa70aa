"""Check that multi-pass jobs shuffle their documents only once, with unchanged results."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, measure_data_movement
from tests.samples import messages, make_standard_tables, write_tables
from topicmood.operators import parts
from topicmood.operators.choices import SelectedModels
from topicmood.operators.features import FeatureConfig, feature_names
from topicmood.operators.messages import BLOCKS
from topicmood.operators.naive_bayes import NaiveBayes
from topicmood.operators.training import TrainingSet
from topicmood.operators.trees import DecisionTree
from topicmood.plans import models, models_sql, scoring, vocabularies, vocabularies_sql
from topicmood.plans.inputs import read_training_set
from topicmood.runtime import union_all
from topicmood.scales import ORDINAL

N_DOCUMENTS = 12_000


@pytest.fixture(scope="module")
def long_topics_dir(spark, tmp_path_factory) -> str:
    """Write synthetic topics with far more rows than terms, so documents dominate the shuffle."""
    train_rows = messages(dict.fromkeys(["big", ""], N_DOCUMENTS // 2), ORDINAL)
    tables = {**make_standard_tables(), "ordinal_train": train_rows}
    return write_tables(tmp_path_factory.mktemp("long-topics"), tables)


@pytest.fixture
def one_split_topic(monkeypatch):
    """Set the part size so that only the largest sample topic is split."""
    monkeypatch.setattr(parts, "PART_ROWS", 100)


def count_rows_shuffled_after_read(
    spark, monkeypatch, job, data_dir, *sets, **settings
) -> int:
    data = read_training_set(spark, data_dir, ORDINAL, *sets, **settings)
    monkeypatch.setattr(f"{job.__module__}.read_training_set", lambda *_, **__: data)
    return measure_data_movement(spark, lambda: job(spark, data_dir).collect())["rows"]


def test_edge_case_rows_are_persisted_to_disk_then_unpersisted(spark, small_parts):
    # Synthetic documents with null and empty topics and texts; every row is duplicated.
    topic_sizes = {"large": 40, None: 40, "": 5, "small": 10}
    texts = [None, "", " ", "good game"]
    rows = [
        (topic, n, texts[n % 4])
        for topic, size in topic_sizes.items()
        for n in range(size)
    ] * 2
    documents_df = spark.createDataFrame(
        rows, "topic string, row_id bigint, text string"
    )
    data = TrainingSet(documents_df, ORDINAL, FeatureConfig(sets=("text",)), folds=None)
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_persistent_rdds())
    with data.shuffled_once("row_id") as subsets:
        topics = [
            {row.topic for row in subset.documents.collect()} for subset in subsets
        ]
        assert topics == [{"", "small"}, {"large", None}]
        assert_same_rows(
            union_all(s.documents.select(documents_df.columns) for s in subsets), rows
        )
        assert_same_rows(
            union_all(subset.vocabulary for subset in subsets), data.vocabulary
        )
        levels = [
            rdd.getStorageLevel()
            for key, rdd in get_persistent_rdds().items()
            if key not in initial_rdd_ids
        ]
        assert [level.useMemory() for level in levels] == [False, False]
    assert set(get_persistent_rdds()) <= initial_rdd_ids


def test_coverage_shuffles_each_document_once(spark, monkeypatch, long_topics_dir):
    job = vocabularies.vocabulary_coverage
    n_shuffled = count_rows_shuffled_after_read(
        spark, monkeypatch, job, long_topics_dir, *BLOCKS, folds=None
    )
    assert n_shuffled < 1.5 * N_DOCUMENTS


def test_coverage_matches_sql_for_split_and_unsplit_topics(
    spark, sample_dir, one_split_topic
):
    report_df = vocabularies.vocabulary_coverage(spark, sample_dir)
    assert (
        assert_matches_sql(report_df, vocabularies_sql.VOCABULARY_COVERAGE, sample_dir)
        == 12
    )


def test_quantile_trees_shuffle_each_document_once(spark, monkeypatch, long_topics_dir):
    job = models.tree_quantile_fit
    n_shuffled = count_rows_shuffled_after_read(
        spark, monkeypatch, job, long_topics_dir, "both"
    )
    assert n_shuffled < 1.5 * N_DOCUMENTS


def test_quantile_trees_match_sql_for_split_and_unsplit_topics(
    spark, sample_dir, one_split_topic
):
    nodes_df = models.tree_quantile_fit(spark, sample_dir)
    assert assert_matches_sql(nodes_df, models_sql.QUANTILE_TREE_NODES, sample_dir) > 0


@pytest.mark.parametrize(
    "job", [vocabularies.vocabulary_coverage, models.tree_quantile_fit]
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path, {})).count() == 0


def test_model_selection_and_retraining_shuffle_each_document_once(
    spark, monkeypatch, long_topics_dir
):
    job = scoring.best_model_feed_rating
    assert (
        count_rows_shuffled_after_read(spark, monkeypatch, job, long_topics_dir)
        < 1.5 * N_DOCUMENTS
    )


def test_retraining_without_broadcast_does_not_reshuffle_documents(
    spark, long_topics_dir, no_broadcasts
):
    best_models_df = spark.createDataFrame(
        [("big", "both", "tree", 0.5), ("", "text", "naive_bayes", 0.5)],
        ["topic", "feature_set", "model", "micro_mae"],
    )
    classifiers = NaiveBayes(), DecisionTree()
    with read_training_set(spark, long_topics_dir, ORDINAL).shuffled_once("label") as (
        data,
    ):
        metrics = measure_data_movement(
            spark, lambda: SelectedModels.retrain(data, best_models_df, *classifiers)
        )
    assert metrics["rows"] < 0.1 * N_DOCUMENTS


def test_feature_names_shuffles_each_term_once_and_preserves_indices(spark):
    # Synthetic documents with tied counts, duplicate rows, and null or empty topics and texts.
    texts = [("b a é Z", "c c a"), ("a b Z é", None), ("", " a"), (None, "")] * 2
    rows = [(topic, *text) for topic in ("x", "", None) for text in texts]
    documents_df = spark.createDataFrame(
        rows, "topic string, text_cat string, text_con string"
    )
    data = TrainingSet(
        documents_df, ORDINAL, FeatureConfig(sets=("both",), min_df=1), folds=None
    )
    terms = data.vocabulary.collect()
    offsets = {"text_cat": 0, "text_con": 5}
    expected = [
        (t.topic, "both", offsets[t.block] + t.term_index, t.block, t.term)
        for t in terms
    ]
    names_df = feature_names(data.vocabulary, data.features, data.by)
    assert measure_data_movement(spark, names_df.collect)["rows"] == len(terms) == 24
    assert_same_rows(names_df, expected)
