"""Tests for scoring the feed with each topic's best model configuration."""

from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import STOP_WORDS, make_standard_tables, write_tables
from topicmood.cli import main
from topicmood.operators import parts
from topicmood.plans.scoring import best_model_feed_rating
from topicmood.plans.scoring_sql import BEST_CONFIG_FEED_PREDICTIONS
from topicmood.sources.model_store import ModelStore
from topicmood.sources.store import load


def test_saved_best_models_score_standalone_and_are_overwritten_on_rerun(
    spark, sample_dir, tmp_path
):
    output_dir = str(tmp_path / "output")
    scored_df = best_model_feed_rating(spark, sample_dir, output_dir)
    assert assert_matches_sql(scored_df, BEST_CONFIG_FEED_PREDICTIONS, sample_dir) == 60
    assert [
        load(spark, f"{output_dir}/{name}").count() for name in ("setups", "winners")
    ] == [32, 4]
    stop_words = ModelStore(spark, f"{output_dir}/models").stop_words().collect()
    assert [row.stop_words for row in stop_words] == [[*STOP_WORDS]] * 4

    input_args = [
        "--feed",
        f"{sample_dir}/message_feed.parquet",
        "--models",
        f"{output_dir}/models",
    ]
    main(["score", "best", *input_args, "--output", f"{tmp_path}/again"])
    assert_same_rows(load(spark, f"{tmp_path}/again"), scored_df)

    feed_only_dir = write_tables(
        tmp_path / "in", {"message_feed": make_standard_tables()["message_feed"]}
    )
    unscored_df = best_model_feed_rating(spark, feed_only_dir, output_dir)
    assert_same_rows(unscored_df.select(unscored_df.columns[3:]), [(None,) * 4] * 60)
    assert load(spark, f"{output_dir}/models").count() == 0


def test_splitting_topics_does_not_change_model_selection_or_scores(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(parts, "PART_ROWS", 100)
    scored_df = best_model_feed_rating(spark, sample_dir)
    assert assert_matches_sql(scored_df, BEST_CONFIG_FEED_PREDICTIONS, sample_dir) == 60
