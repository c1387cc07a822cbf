"""Spark session and data directory fixtures shared by all tests."""

import os

import pytest

from papertwine import build_session
from tests import made_up

# Tuned for many small jobs, where planning and compilation cost more than execution.
SPARK_CONF = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.default.parallelism": "3",
    "spark.sql.shuffle.partitions": "3",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    session = build_session("papertwine-tests", SPARK_CONF | checkpoint_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Map dataset names to directories of provided, generated edge-case and empty tables."""
    data_root = os.environ["TEST_DATA_DIR"]
    return {
        "tiny": f"{data_root}/sf0.001",
        "small": f"{data_root}/sf0.01",
        "medium": f"{data_root}/sf0.1",
        "odd": made_up.write_tables(
            tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
        ),
        "empty": made_up.write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
