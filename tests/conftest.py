"""Shared pytest fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest

from postlens.session import BROADCAST_ROWS, MODEL_BYTES, TASK_ROWS, build_session
from tests import rough_tables


def get_data_folder(name):
    if (
        "TEST_DATA_DIR" not in os.environ
        or not (folder := Path(os.environ["TEST_DATA_DIR"]) / name).is_dir()
    ):
        pytest.fail(
            f"This test needs sample tables: set TEST_DATA_DIR to the folder that holds {name}.",
            pytrace=False,
        )
    return str(folder)


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        # An unusual UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # The remaining settings are tuned for running a few thousand tiny jobs.
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    """Sample tables large enough for model training."""
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def rough_folder(spark, tmp_path_factory):
    """Small tables of mostly edge-case rows, under a path that requires glob escaping."""
    return rough_tables.write(
        tmp_path_factory.mktemp("rough") / "tables [1]", rough_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    """Empty tables."""
    return rough_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(
    scope="session",
    params=["rough", *os.environ.get("TEST_DATA_SETS", "sf0.01").split()],
)
def folder(request, rough_folder):
    """Parametrize a test over the edge-case tables and each test data subfolder listed in TEST_DATA_SETS."""
    return rough_folder if request.param == "rough" else get_data_folder(request.param)


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    original_values = []

    def set_conf(name, value):
        original_values.append((name, spark.conf.get(name, None)))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, original_value in reversed(original_values):
        if original_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original_value)


@pytest.fixture
def as_if_huge(settings):
    """Lower the size thresholds so that small tables exercise the code paths for very large ones."""
    settings(BROADCAST_ROWS.setting, 0)
    settings(MODEL_BYTES.setting, 700)
    settings(TASK_ROWS.setting, 5)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
