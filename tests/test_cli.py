from tests.compare import assert_same_rows
from topicmood.cli import main
from topicmood.sources.store import load


def test_list_describes_reports(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert (
        "class_quotas: Each two-point topic's" in stdout and "read_table" not in stdout
    )


def test_show_prints_report_saved_by_run(spark, sample_dir, tmp_path, capsys):
    main(["run", "topic_sizes", "--data", sample_dir, "--output", str(tmp_path)])
    run_stdout = capsys.readouterr().out
    main(["show", str(tmp_path / "topic_sizes")])
    assert "café/#1" in run_stdout and capsys.readouterr().out == run_stdout


def test_saved_models_score_feed(spark, sample_dir, tmp_path):
    main(["run", "nb_final_models", "--data", sample_dir, "--output", str(tmp_path)])
    input_args = [
        "--feed",
        f"{sample_dir}/message_feed.parquet",
        "--models",
        f"{tmp_path}/models",
    ]
    main(["score", "binary", *input_args, "--output", f"{tmp_path}/scores"])
    scores_df = load(spark, f"{tmp_path}/scores")
    assert (scores_df.count(), scores_df.filter("prediction IS NOT NULL").count()) == (
        60,
        30,
    )


def test_saved_forests_reproduce_training_job_predictions(spark, sample_dir, tmp_path):
    main(["run", "forest_feed_rating", "--data", sample_dir, "--output", str(tmp_path)])
    input_args = [
        "--feed",
        f"{sample_dir}/message_feed.parquet",
        "--models",
        f"{tmp_path}/models",
    ]
    main(["score", "forest", *input_args, "--output", f"{tmp_path}/again"])
    rescored_df = load(spark, f"{tmp_path}/again")
    assert rescored_df.count() == 60
    assert_same_rows(rescored_df, load(spark, f"{tmp_path}/ratings"))
