"""Each job's input is shuffled into three files. The job stops after the second file and that
batch's commit is deleted to simulate a crash; a new job instance then replays it and continues.
"""

import random
from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.samples import STOP_WORDS, make_arrow_table, make_standard_tables, table
from topicmood.operators.features import FeatureConfig
from topicmood.operators.messages import enrich, labelled_rows
from topicmood.operators.metrics import ordinal_scores
from topicmood.operators.naive_bayes import NaiveBayes, term_parameters
from topicmood.operators.quotas import topic_quotas
from topicmood.operators.similarity import CandidatePool, PoolSearch
from topicmood.operators.training import TrainingSet, classify
from topicmood.plans.scoring import score_deliveries
from topicmood.scales import BINARY, ORDINAL
from topicmood.sources.model_store import ModelStore
from topicmood.sources.store import StoredTable
from topicmood.streaming.base import read_stream
from topicmood.streaming.feed import (
    DailySentimentJob,
    LatestMessagesJob,
    PreparedFeedJob,
)
from topicmood.streaming.labelled import (
    ErrorMonitorJob,
    ModelUpdateJob,
    PoolSelectionJob,
    QuotaUpdateJob,
)

TEXT_FEATURES = FeatureConfig(STOP_WORDS, sets=("text",))
TABLES = make_standard_tables()


@pytest.fixture
def whole(spark):
    return lambda name: table(spark, name, TABLES[name])


@pytest.fixture
def run(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    landing_dir.mkdir()

    def process_available_files(job_factory, table_name):
        job = job_factory(spark, str(output_dir))
        job.start(
            read_stream(spark, str(landing_dir), table_name, files_per_batch=1)
        ).awaitTermination()
        return job

    def run_with_restart(job_factory, table_name, batches=None):
        rows = random.Random(0).sample(TABLES[table_name], len(TABLES[table_name]))
        first, second, third = batches or (rows[0::3], rows[1::3], rows[2::3])
        pq.write_table(make_arrow_table(table_name, first), landing_dir / "1.parquet")
        pq.write_table(make_arrow_table(table_name, second), landing_dir / "2.parquet")
        process_available_files(job_factory, table_name)
        for commit_file in (output_dir / "progress" / "commits").glob("*1*"):
            commit_file.unlink()
        pq.write_table(make_arrow_table(table_name, third), landing_dir / "3.parquet")
        return process_available_files(job_factory, table_name)

    return run_with_restart


def test_each_delivery_is_prepared_exactly_once(run, whole):
    prepared_df = run(PreparedFeedJob, "message_feed").read()
    assert_same_rows(
        prepared_df,
        enrich(whole("message_feed")).select(prepared_df.columns).distinct(),
    )


def test_duplicates_are_dropped_before_reaching_single_state_store(spark, tmp_path):
    # Consecutive ids this large are equal when cast to double.
    ids = [2**60 + n for n in range(10)] + [None, 7] * 1500
    rows = make_arrow_table(
        "message_feed", [{"delivery_id": delivery_id} for delivery_id in ids]
    )
    (tmp_path / "landing").mkdir()
    pq.write_table(rows, tmp_path / "landing" / "1.parquet")
    job = PreparedFeedJob(spark, str(tmp_path / "output"))
    query = job.start(read_stream(spark, str(tmp_path / "landing"), "message_feed"))
    query.awaitTermination()

    assert_same_rows(
        job.read().select("delivery_id"), [(delivery_id,) for delivery_id in set(ids)]
    )
    (state,) = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.customMetrics["numDroppedDuplicateRows"]) == (
        12,
        0,
    )


def test_keeps_latest_delivery_regardless_of_arrival_order(run):
    def make_delivery(delivery_id, day, text, topic="t"):
        ids = {"delivery_id": delivery_id, "message_id": 1, "topic": topic}
        return {**ids, "received_at": datetime(2024, 3, day), "text": text}

    batches = [
        [make_delivery(1, 9, "tied"), make_delivery(7, 1, "stray", None)],
        [make_delivery(2, 9, None), make_delivery(1, 9, "tied")],
        [
            make_delivery(3, 4, "old"),
            make_delivery(7, 1, "stray", None),
            make_delivery(8, 1, "other", "T"),
        ],
    ]
    job = run(LatestMessagesJob, "message_feed", batches)
    latest_df = job.read().select("topic", "delivery_id", "n_deliveries", "text")
    assert_same_rows(latest_df, [("t", 2, 3, None), ("T", 8, 1, "other")])
    assert_same_rows(
        job.quarantine.read().select("delivery_id", "reason"), [(7, "null topic")]
    )


def test_daily_sentiment_matches_batch_scoring(spark, tmp_path, run, whole):
    model = NaiveBayes().fit(
        TrainingSet.of_own_rows(whole("binary_train"), BINARY, TEXT_FEATURES)
    )
    model_store = ModelStore(spark, str(tmp_path / "models")).save_naive_bayes(model)
    days_df = (
        whole("message_feed")
        .selectExpr("delivery_id", "date(posted_at) AS day")
        .distinct()
    )
    scored_df = score_deliveries(whole("message_feed"), model_store).join(
        days_df, "delivery_id"
    )
    daily_groups = scored_df.dropna(subset=["prediction", "day"]).groupBy(
        "topic", "day"
    )
    expected_df = daily_groups.agg(
        F.count("*"), F.sum("prediction"), F.avg("prediction")
    )
    assert_same_rows(
        run(partial(DailySentimentJob, models=model_store), "message_feed").read(),
        expected_df,
    )


def test_quotas_include_rows_received_before_topic_became_eligible(run, whole):
    quotas_df = run(partial(QuotaUpdateJob, scale=ORDINAL), "ordinal_train").read()
    expected_df = topic_quotas(whole("ordinal_train"), ORDINAL, ORDINAL.pool_share)
    columns = ["topic", "label", "n_class", "quota"]
    assert_same_rows(
        quotas_df.filter("kept").select(columns), expected_df.select(columns)
    )
    excluded_df = (
        quotas_df.filter("NOT kept").select("topic", "n_usable", "quota").distinct()
    )
    assert_same_rows(excluded_df, [("small", 20, None)])


@pytest.mark.parametrize("many_topics", [False, True])
def test_higher_ranked_pool_rows_replace_earlier_selections(
    run, whole, request, many_topics
):
    if many_topics:
        request.getfixturevalue("small_tiles")
    search = PoolSearch(whole("ordinal_train"), ORDINAL, ORDINAL.pool_share)
    selected_df = run(partial(PoolSelectionJob, search=search), "ordinal_pool").read()
    assert_same_rows(
        selected_df, search.select(CandidatePool(whole("ordinal_pool"), ORDINAL))
    )


def test_incremental_model_updates_match_batch_fit(run, whole):
    streamed_df = run(
        partial(ModelUpdateJob, scale=BINARY, features=TEXT_FEATURES), "binary_train"
    ).read()
    model = NaiveBayes().fit(
        TrainingSet.of_own_rows(whole("binary_train"), BINARY, TEXT_FEATURES)
    )
    assert_same_rows(
        streamed_df,
        term_parameters(model.with_parameters()).select(streamed_df.columns),
    )


def test_single_row_batch_writes_only_its_frequent_terms(run, tmp_path):
    last_row = {"row_id": 10**9, "topic": "big", "label": 1, "text": "superb unheard"}
    batches = [TABLES["binary_train"][:100], TABLES["binary_train"][100:], [last_row]]
    job = run(
        partial(ModelUpdateJob, scale=BINARY, features=TEXT_FEATURES),
        "binary_train",
        batches,
    )
    written_counts = pq.read_table(
        max((tmp_path / "output" / "models").iterdir()) / "kind=counts"
    )
    assert sorted(written_counts["term"].to_pylist()) == ["", "superb"]
    assert_same_rows(
        job.models.stop_words().filter("topic = 'big'"), [("big", [*STOP_WORDS])]
    )


def test_multi_topic_batch_updates_only_affected_counts(spark, tmp_path, monkeypatch):
    job = ModelUpdateJob(spark, str(tmp_path / "output"), BINARY, TEXT_FEATURES)
    (landing_dir := tmp_path / "landing").mkdir()

    def run_batch(n_topics, text, n_copies):
        rows = [
            {"topic": f"t{n}", "label": 1, "text": text} for n in range(n_topics)
        ] * n_copies
        pq.write_table(
            make_arrow_table("binary_train", rows), landing_dir / f"{text}.parquet"
        )
        query = job.start(read_stream(spark, str(landing_dir), "binary_train"))
        query.awaitTermination()
        (state,) = query.lastProgress.stateOperators
        return state.numRowsUpdated, state.numRowsTotal

    with monkeypatch.context() as patch:
        patch.delattr(StoredTable, "_read_version")
        assert run_batch(400, "good bad", 20) == (1200, 1200)
        assert run_batch(150, "good", 1) == (300, 1200)
    stored_model = ModelStore(spark, job.table.path).load_naive_bayes()
    counts_df = term_parameters(stored_model.terms).groupBy("term", "df").count()
    assert_same_rows(counts_df, [("good", 21, 150), ("bad", 20, 150)])


def test_error_metrics_aggregate_all_rows_instead_of_batch_means(run, whole):
    model = NaiveBayes().fit(
        TrainingSet.of_own_rows(whole("ordinal_train"), ORDINAL, TEXT_FEATURES)
    )
    scored_df = classify(model, labelled_rows(whole("ordinal_pool"), ORDINAL))
    expected_df = ordinal_scores(
        scored_df.filter("prediction IS NOT NULL"), ["topic"], ORDINAL
    )
    errors_df = run(partial(ErrorMonitorJob, model=model), "ordinal_pool").read()
    assert_same_rows(errors_df, expected_df.drop("total_error"))
