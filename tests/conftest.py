from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.samples import make_standard_tables, write_tables
from topicmood.operators import lookup, ordering, parts, similarity
from topicmood.session import build_session


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir(spark, tmp_path_factory) -> str:
    """Return a temporary directory containing the synthetic tables from `make_standard_tables`."""
    return write_tables(tmp_path_factory.mktemp("samples"), make_standard_tables())


@pytest.fixture
def set_conf(spark):
    """Override Spark session configuration for the duration of one test."""
    original_conf = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


# The fixtures below lower size thresholds so that small inputs exercise the large-scale code paths.


@pytest.fixture
def no_broadcasts(monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 50)
    monkeypatch.setattr(lookup, "HOT_KEY_SAMPLE", 0.5)


@pytest.fixture
def short_runs(monkeypatch):
    monkeypatch.setattr(ordering, "WINDOW_ROWS", 0)
    monkeypatch.setattr(ordering, "RUN_IDS", 8)


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(parts, "PART_ROWS", 50)
    monkeypatch.setattr(parts, "FAN_IN", 4)


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(similarity, "COHORT_TOPICS", 2)
    monkeypatch.setattr(similarity, "TILE_ROWS", 8)
    monkeypatch.setattr(similarity, "WAVE_GROWTH", 4)
