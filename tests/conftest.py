"""Shared fixtures for the Spark session, data folders and size limits."""

import os
from contextlib import suppress
from pathlib import Path

import pytest

from pannier.runtime.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "8",
        # A large UTC offset and daylight saving time expose implicit time zone dependencies.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("pannier-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides the session config for the duration of one test."""
    changed_keys = []

    def set_conf(conf):
        for key, value in conf.items():
            changed_keys.append(key)
            spark.conf.set(key, str(value))

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def scratch_bytes(spark):
    """Return a function that sums the sizes of checkpoint files written since the test began."""

    def iter_file_sizes():
        for folder, _, filenames in os.walk(spark.conf.get("spark.checkpoint.dir")):
            for path in (Path(folder, filename) for filename in filenames):
                with suppress(FileNotFoundError):
                    yield path, path.stat().st_size

    existing_files = dict(iter_file_sizes())
    return lambda: sum(
        size for path, size in iter_file_sizes() if path not in existing_files
    )


@pytest.fixture
def checkpointed_plans(spark, monkeypatch):
    """Capture the physical plans of checkpointed DataFrames, which the final plan omits."""
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def record_and_checkpoint(df):
        checkpointed_df = original_checkpoint(df)
        plans.append(get_physical_plan(df))
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", record_and_checkpoint)
    return plans


def data_folder(name):
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def small_dir():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(folder)
    return str(folder)
