"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from coverbook.session import build_session
from coverbook.sources.warehouse import Warehouse
from tests.datasets import generate_dirty_tables, write_dataset

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture
def shuffling_spark(spark):
    """Return a session with auto-broadcast disabled, so joins shuffle as on very large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def sample_dataset(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(f"set TEST_DATA_DIR to the folder that holds {name}")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return sample_dataset("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return sample_dataset("sf0.01")


@pytest.fixture(scope="session")
def dirty_data(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("dirty"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))
