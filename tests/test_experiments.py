import csv
from dataclasses import replace

import pytest

from tests.compare import assert_same_rows
from tests.samples import STOP_WORDS
from topicmood.plans import preparation
from topicmood.plans.models import logistic_predict
from topicmood.scales import BINARY
from topicmood.sources.store import load


def test_preparation_jobs_report_dropped_rows(spark, sample_dir, tmp_path):
    preparation.frequent_topics(spark, sample_dir, str(tmp_path))
    reason_counts_df = load(spark, f"{tmp_path}/quarantine").groupBy("reason").count()
    expected = [("null topic", 10), ("null label", 2), ("label off the scale", 2)]
    assert_same_rows(reason_counts_df, expected)

    assert preparation.prepare_pool(spark, sample_dir, str(tmp_path)).count() == 200
    assert_same_rows(load(spark, f"{tmp_path}/report"), [(201, 1)])
