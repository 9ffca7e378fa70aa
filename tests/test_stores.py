import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tests.compare import assert_same_rows
from tests.samples import STOP_WORDS, messages, table
from topicmood.operators.features import FeatureConfig
from topicmood.operators.naive_bayes import NaiveBayes, term_parameters
from topicmood.operators.training import TrainingSet
from topicmood.plans.scoring import upsert_deliveries, score_deliveries
from topicmood.scales import BINARY
from topicmood.sources import store
from topicmood.sources.model_store import ModelStore
from topicmood.sources.store import StoredTable, load, save
from topicmood.sources.topic_store import TopicStore

TEXT_FEATURES = FeatureConfig(STOP_WORDS, sets=("text",))


def make_name_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "name string, value int")


def fit(spark, rows):
    train_df = table(spark, "binary_train", rows)
    return NaiveBayes().fit(TrainingSet.of_own_rows(train_df, BINARY, TEXT_FEATURES))


def test_save_overwrites_rows_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    initial_df = save(make_name_value_df(spark, ("a", 1)), str(tmp_path))
    paths_before = set(tmp_path.rglob("*"))
    save(initial_df.selectExpr("name", "value + 1 AS value"), str(tmp_path))
    assert_same_rows(load(spark, str(tmp_path)), [("a", 2)])
    assert paths_before < set(tmp_path.rglob("*"))
    assert len(StoredTable(spark, str(tmp_path)).superseded()) == 1


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    saved_df = save(make_name_value_df(spark, ("a", 1)), str(tmp_path))
    with pytest.raises(SparkRuntimeException):
        save(
            saved_df.selectExpr("name", "int(raise_error(name)) AS value"),
            str(tmp_path),
        )
    assert_same_rows(load(spark, str(tmp_path)), [("a", 1)])


def test_loading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load(spark, str(tmp_path / "missing"))


@pytest.mark.parametrize("max_versions", [2, 16])
def test_upsert_replaces_all_rows_with_matching_keys(
    spark, tmp_path, monkeypatch, max_versions
):
    monkeypatch.setattr(store, "MAX_VERSIONS", max_versions)
    stored_table = StoredTable(spark, str(tmp_path), key=["name"])
    stored_table.upsert(
        make_name_value_df(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4))
    )
    stored_table.upsert(make_name_value_df(spark, ("a", 5), ("b", 6))).upsert(
        make_name_value_df(spark, ("b", 7), ("d", 8))
    )
    stored_table.upsert(make_name_value_df(spark), batch=0)
    assert_same_rows(
        load(spark, str(tmp_path)), [("a", 5), ("b", 7), ("c", 4), ("d", 8)]
    )
    assert stored_table.has_batch(0) and not stored_table.has_batch(1)


def test_small_upserts_do_not_rewrite_full_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_VERSIONS", 3)
    stored_table = StoredTable(spark, str(tmp_path), key=["name"])
    stored_table.upsert(
        spark.range(20_000).selectExpr("string(id) AS name", "0 AS value")
    )
    for value in range(1, 6):
        stored_table.upsert(
            make_name_value_df(spark, ("7", value), (f"new {value}", value))
        )
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        < 20_050
    )
    assert stored_table.read().count() == 20_005 and len(stored_table.superseded()) == 4

    keys_df = make_name_value_df(
        spark, ("7", 0), ("8", 0), ("new 1", 0), ("absent", 0)
    ).select("name")
    assert_same_rows(
        stored_table.read_matching(keys_df), [("7", 5), ("8", 0), ("new 1", 1)]
    )


def count_scanned_rows(df):
    """Return the total number of rows output by the Parquet scans of an executed query."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parq" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.mark.parametrize(
    "n_names", [0, 12, store.MAX_PUSHDOWN_KEYS, store.MAX_PUSHDOWN_KEYS + 1]
)
def test_reading_few_keys_scans_only_matching_pages(spark, tmp_path, set_conf, n_names):
    set_conf("spark.sql.adaptive.enabled", "false")
    df = spark.range(0, 400_000, 1, 1).selectExpr(
        "string(id % 20000) AS name", "id AS value"
    )
    stored_table = StoredTable(spark, str(tmp_path), key=["name", "value"]).upsert(df)
    keys_df = df.filter(df.name.isin([str(n * 1601 % 20_000) for n in range(n_names)]))
    matched_df = stored_table.read_matching(keys_df)
    assert_same_rows(matched_df, keys_df)
    assert (
        20 * n_names <= count_scanned_rows(matched_df) <= 2 * store.PAGE_ROWS * n_names
    )


def test_fetch_supports_any_topic_name_and_prunes_partitions(spark, tmp_path, capsys):
    names = [
        "",
        " ",
        "a",
        "A",
        "a ",
        "../x=1/#@&:,'*",
        "é",
        "1",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    rows = [{"row_id": n, "topic": name} for n, name in enumerate([*names, None])]
    topic_store = TopicStore(spark, str(tmp_path)).replace(
        table(spark, "binary_train", rows)
    )
    for row_id, name in enumerate(names):
        assert_same_rows(
            topic_store.fetch(name).select("row_id", "topic"), [(row_id, name)]
        )
    topic_store.fetch("a").explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "PartitionFilters: [isnotnull(topic_bucket" in plan
        and "EqualTo(topic,a)" in plan
    )


def test_retraining_topic_fully_replaces_only_its_model(spark, tmp_path):
    model_store = ModelStore(spark, str(tmp_path / "models"))
    model_store.save_naive_bayes(
        fit(spark, messages({"kept": 40, "redone": 40}, BINARY))
    )
    expected_terms = (
        term_parameters(model_store.load_naive_bayes().terms)
        .filter("topic = 'kept'")
        .collect()
    )

    stop_word_rows = [
        {"row_id": n, "topic": "redone", "label": 1, "text": "the"} for n in range(21)
    ]
    model_store.save_naive_bayes(fit(spark, stop_word_rows))
    assert_same_rows(
        term_parameters(model_store.load_naive_bayes().terms), expected_terms
    )
    assert_same_rows(
        model_store.stop_words(), [("kept", [*STOP_WORDS]), ("redone", [*STOP_WORDS])]
    )

    delivery = {"delivery_id": 1, "topic": "redone", "text": "awful"}
    feed_df = table(spark, "message_feed", [delivery, delivery])
    for _ in range(2):
        scores_df = upsert_deliveries(
            score_deliveries(feed_df, model_store), str(tmp_path / "scores")
        )
        assert_same_rows(scores_df, [(1, None, "redone", 1, 1.0)])


@pytest.mark.parametrize("n_deliveries", [10, 200])
def test_feed_scoring_shuffles_text_once(
    spark, tmp_path, small_parts, capsys, n_deliveries
):
    model = fit(spark, messages({"a": 25}, BINARY))
    model_store = ModelStore(spark, str(tmp_path)).save_naive_bayes(model)
    deliveries = [
        {"delivery_id": n, "topic": "a", "text": "awful"} for n in range(n_deliveries)
    ]
    scores_df = score_deliveries(
        table(spark, "message_feed", deliveries * 2), model_store
    )
    scores_df.explain("formatted")
    assert len(re.findall(r"\) Exchange\nInput.*\btext#", capsys.readouterr().out)) == 1
    assert sorted(row.delivery_id for row in scores_df.collect()) == list(
        range(n_deliveries)
    )


def test_saving_model_with_mismatched_settings_raises(spark, tmp_path):
    model = fit(spark, messages({"a": 25}, BINARY))
    model_store = ModelStore(spark, str(tmp_path)).save_naive_bayes(model)
    with pytest.raises(ValueError, match="other settings"):
        model_store.save_naive_bayes(replace(model, smoothing=0.5))
