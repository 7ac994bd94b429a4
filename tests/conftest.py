import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kitledger.session import build_session
from kitledger.sources.warehouse import Warehouse
from tests.builders import LARGE_DATA_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    scratch_dir = tmp_path_factory.mktemp("scratch")
    conf = {
        "spark.checkpoint.dir": str(scratch_dir),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny jobs, so rendering their query plans costs more than executing them.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides the Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    configure(LARGE_DATA_CONF)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
