from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from pacesetter.session import build_session
from pacesetter.storage.store import Store
from tests.awkward import EdgeCaseTableGenerator, write_tables
from tests.interruptions import FaultInjector
from tests.samples import treated_as_large


@pytest.fixture(scope="session", autouse=True)
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        # Retry a failed task once to simulate task retries on a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Daylight saving time skips midnight in this zone, exposing any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Havana",
    }
    session = build_session("pacesetter tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(samples_dir: str) -> str:
    return f"{samples_dir}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(samples_dir: str) -> str:
    return f"{samples_dir}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(samples_dir: str) -> str:
    return f"{samples_dir}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseTableGenerator(seed=2).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def store(spark: SparkSession) -> Store:
    return Store.in_scratch(spark)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with treated_as_large(spark):
        yield


@pytest.fixture
def interruptions(monkeypatch: pytest.MonkeyPatch) -> FaultInjector:
    return FaultInjector(monkeypatch)
