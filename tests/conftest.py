from __future__ import annotations

import os

import pytest

from scanlane.operators.skew import HOT_KEY_SETTING
from scanlane.session import build_session
from scanlane.sources import folders
from scanlane.sources.tables import Table
from tests import awkward_data


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone far from UTC, to catch results that depend on the time zone."""
    configs = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", configs)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("awkward")
    awkward_data.write_input_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, setting) -> str:
    """Run a test on the sample tables, and on the edge-case tables with a threshold that splits their hot keys."""
    if request.param == "awkward":
        setting(HOT_KEY_SETTING, awkward_data.HOT_KEY_ROWS)
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def setting(spark):
    """Override Spark session configs for one test and restore them afterwards."""
    original_values = {}

    def set_config(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_config
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def fail_once(monkeypatch):
    """Make the next append to the named table fail, simulating a job crash at that point."""
    original_append = Table.append
    tables_to_fail = set()

    def flaky_append(table: Table, *args, **kwargs) -> dict:
        name = os.path.basename(table.path)
        if name in tables_to_fail:
            tables_to_fail.remove(name)
            raise OSError("disk full")
        return original_append(table, *args, **kwargs)

    monkeypatch.setattr(Table, "append", flaky_append)
    return tables_to_fail.add


@pytest.fixture
def new_run(monkeypatch):
    """Return a function that simulates a restart: existing output is then treated as written by an earlier process."""
    return lambda: monkeypatch.setattr(folders, "_made", set())
