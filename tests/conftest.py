import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from galewatch.session import build_session
from tests.making import (
    force_small_series_blocks,
    write_empty_tables,
    write_edge_case_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a zone far from UTC to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, data_dir) -> str:
    """Return a directory of small tables covering edge cases that are rare in real data."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, data_dir) -> str:
    """Return a directory with the saved models, where every table that grows with the data is empty."""
    return write_empty_tables(tmp_path_factory.mktemp("empty"), data_dir)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def cut_series(spark) -> Iterator[None]:
    with force_small_series_blocks(spark):
        yield
