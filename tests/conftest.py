from __future__ import annotations

import os

import pytest

from corpuslab.session import ROWS_PER_SLICE, IntSetting, build_session
from tests import odd_rows
from tests.support import add_table_files


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run many short jobs, so the optimising JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so use one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Allow one retry per task, since a cluster would also retry failed tasks.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return add_table_files(tmp_path_factory.mktemp("odd"), **odd_rows.all_tables())


@pytest.fixture
def configure(spark):
    """Override a Spark setting for the duration of a test."""
    overridden_keys = set()

    def set_conf(setting: IntSetting, value: int) -> None:
        overridden_keys.add(setting.key)
        spark.conf.set(setting.key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def tiny_slices(configure):
    """Treat any key with more than a few rows as a hot key."""
    configure(ROWS_PER_SLICE, 5)
