import pytest
from pyspark.errors import PythonException

from tests.compare import assert_same_rows, get_shuffle_metrics
from topicmood.llm import sidecars
from topicmood.llm.sidecars import SidecarTable
from topicmood.runtime import stash

KEY_COLUMNS = ["number", "tag"]


@pytest.fixture(autouse=True)
def short_pages(monkeypatch, set_conf):
    monkeypatch.setattr(sidecars, "PAGE_ROWS", 64)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    set_conf("spark.sql.adaptive.enabled", "false")


@pytest.fixture(scope="module")
def rows(spark):
    """Return a three-file table with a hot key (a third of the rows), null keys and conflicting column names."""
    return stash(
        spark.range(0, 900, 1, 3).selectExpr(
            "CASE WHEN id % 3 = 0 THEN 4 WHEN id % 50 != 1 THEN id END AS number",
            "binary(string(id % 3)) AS tag",
            "if(id % 7 = 0, NULL, repeat('é', if(id = 5, 2000000, int(id % 4)))) AS text",
            *(
                f"id AS {name}"
                for name in ("shard", "key", "row", "found", "_metadata", "`a.b`")
            ),
        )
    )


@pytest.fixture(scope="module")
def findings(spark):
    keys_df = spark.range(0, 500, 2).selectExpr(
        "id AS number", "explode(array('0', '1')) AS tag"
    )
    spans_expr = "if(number % 10 = 0, NULL, array_repeat(struct(number, 1), int(number % 3))) AS spans"
    return keys_df.selectExpr(
        "number", "binary(tag) AS tag", spans_expr, "true AS kept"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_matches_spark_join_without_shuffling(rows, findings, how):
    joined_df = SidecarTable(rows, findings, KEY_COLUMNS).join(how)
    expected_df = rows.join(findings, KEY_COLUMNS, how)
    assert joined_df.columns == expected_df.columns and not expected_df.isEmpty()
    assert_same_rows(joined_df, expected_df)
    assert not list(get_shuffle_metrics(joined_df))
    assert sorted(joined_df.inputFiles()) == sorted(rows.inputFiles())


def test_join_tolerates_different_input_splits_on_rescan(rows, findings, set_conf):
    filtered_df = rows.filter("shard % 5 > 0").select(*KEY_COLUMNS, "text")
    sidecar_table = SidecarTable(filtered_df, findings, KEY_COLUMNS)
    set_conf("spark.sql.files.maxPartitionBytes", "5000")
    assert_same_rows(
        sidecar_table.join("left"), filtered_df.join(findings, KEY_COLUMNS, "left")
    )


def test_materializes_input_without_stable_row_positions(rows, findings):
    shuffled_df = rows.select(*KEY_COLUMNS, "text").distinct()
    assert_same_rows(
        SidecarTable(shuffled_df, findings, KEY_COLUMNS).join(),
        shuffled_df.join(findings, KEY_COLUMNS),
    )


def test_join_handles_empty_input_on_either_side(rows, findings):
    assert (
        SidecarTable(rows.limit(0), findings, KEY_COLUMNS).join("left").collect() == []
    )
    assert_same_rows(
        SidecarTable(rows, findings.limit(0), KEY_COLUMNS).join("left_anti"), rows
    )


def test_missing_sidecar_or_unsupported_join_type_raises(rows, findings, tmp_path):
    sidecar_table = SidecarTable(rows, findings, KEY_COLUMNS, str(tmp_path))
    next(tmp_path.glob("*.arrow")).unlink()
    with pytest.raises(PythonException, match="FileNotFoundError"):
        sidecar_table.join("left").collect()
    with pytest.raises(ValueError, match="how must be"):
        sidecar_table.join("full")
