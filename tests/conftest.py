"""Fixtures shared by all tests. Set TEST_DATA_DIR to the directory of sample datasets."""

from __future__ import annotations

import os

import pytest

from orderloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.retainedExecutions": "10",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("orderloom tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic large inputs."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_shop():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def shop():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_shop():
    return get_sample_dir("sf0.1")
