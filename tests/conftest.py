from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spokehouse.session import build_session
from spokehouse.sources.landing import Landing
from spokehouse.sources.warehouse import Warehouse
from tests.support.inputs import write_dataset
from tests.support.rough_city import write_dirty_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        # Otherwise every sort would zero a multi-megabyte memory page for just a few rows.
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A half-hour UTC offset and DST transitions expose any reliance on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_city() -> str:
    """Return the path of a sample dataset with ten thousand trips."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample dataset sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def rough_city(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dirty_dataset(tmp_path_factory.mktemp("rough_city"))


@pytest.fixture(scope="session")
def empty_city(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty_city"))


@pytest.fixture(params=["sample_city", "rough_city"])
def city(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def landing(spark: SparkSession, tmp_path: Path) -> Landing:
    return Landing(spark, str(tmp_path / "landing é"))
