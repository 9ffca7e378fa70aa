import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from topicmood.operators.ordering import (
    top_n_per_group,
    number_by_id,
    number_rows,
    running_sums,
)


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with one hot key and a mix of dense, sparse, negative and boundary IDs."""
    rng = random.Random(0)
    ids = [*range(-50, 200), *(n * 10**15 for n in range(1, 30)), 2**63 - 1, -(2**63)]
    rng.shuffle(ids)
    values = [
        (rng.choice(["hot", "hot", "", "é"]), id_, rng.randrange(5)) for id_ in ids
    ]
    return spark.createDataFrame(values, "name string, id bigint, value bigint")


@pytest.fixture(params=["whole", "in runs"], autouse=True)
def either_way(request):
    if request.param == "in runs":
        request.getfixturevalue("short_runs")


@pytest.mark.parametrize("by", [["name"], []])
def test_number_by_id_matches_window_function(rows, by):
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy("id"))
    assert_same_rows(
        number_by_id(rows, by, "id", "n"), rows.withColumn("n", row_number)
    )


@pytest.mark.parametrize("by", [["name"], []])
def test_running_sums_match_window_function(rows, by):
    order_by = [F.desc("value"), "id"]
    window = Window.partitionBy(*by).orderBy(*order_by)
    sums_df = running_sums(rows, by, order_by, n=F.lit(1), total=F.col("value"))
    assert_same_rows(
        sums_df,
        rows.select("*", F.count("*").over(window), F.sum("value").over(window)),
    )


def test_number_rows_handles_empty_input(rows):
    assert number_rows(rows.filter("value < 0"), ["name"], ["id"], "n").count() == 0


def test_top_n_limit_is_applied_before_shuffle(rows, capsys):
    top_df = top_n_per_group(rows, ["name"], ["id"], 2, "place")
    top_df.explain()
    assert top_df.count() == 6 and "row_number(), 2, Partial" in capsys.readouterr().out
