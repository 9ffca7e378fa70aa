from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from topicmood.plans import borrowing, preparation
from topicmood.runtime import (
    ScratchSpace,
    run_concurrently,
    checkpoint_with_metrics,
    make_scratch_path,
    get_shared_dir,
    stash,
)


def make_fake_session(master, settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_shared_dir_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert make_scratch_path(session, "job").startswith("hdfs:///shared/job-")
    assert session.sparkContext.folder == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session(master, {}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == (3, 5)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


@pytest.mark.parametrize(("n_rows", "largest"), [(7, 6), (0, 0)])
def test_checkpoint_collects_metrics_on_write(spark, n_rows, largest):
    df, metrics = checkpoint_with_metrics(
        spark.range(n_rows), n=F.count("*"), top=F.max("id")
    )
    assert (df.count(), metrics) == (n_rows, {"n": n_rows, "top": largest})


def test_scratch_tables_are_deleted_on_exit_and_results_are_retained(spark):
    def exists_on_disk(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    with ScratchSpace(spark) as scratch:
        first_df = scratch.stash(spark.range(3))
        second_df = scratch.stash(spark.range(5))
        result_df = stash(first_df.union(second_df))
        scratch.release(first_df)
        assert (exists_on_disk(first_df), exists_on_disk(second_df)) == (False, True)
    assert not exists_on_disk(second_df) and result_df.count() == 8


def test_scratch_dirs_are_cleaned_up_on_exit_even_if_unused(spark):
    with ScratchSpace(spark) as scratch:
        used_dir, unused_dir = (
            Path(urlparse(scratch.folder("files")).path) for _ in range(2)
        )
        (used_dir / "inner").mkdir(parents=True)
    assert used_dir != unused_dir and not used_dir.exists()


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir, capsys):
    borrowing.class_quotas(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<topic:string,label:int>" in plan
        and "In(label, [0,1])" in plan
    )


def test_text_preparation_uses_no_python_udfs(spark, sample_dir, capsys):
    preparation.enrich_text(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan
