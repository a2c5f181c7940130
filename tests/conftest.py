"""Shared pytest fixtures."""

import itertools
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stocklane.session import build_session
from tests.tables import generate_dirty_tables, write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-Xms4g -XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Tests read stage metrics. Above this limit, Spark evicts skipped stages first, even recent ones.
        "spark.ui.retainedStages": "100000",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def datasets(
    sample_root: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, Path]:
    """Return the paths of three complete warehouses: realistic sample data, dirty data and empty tables."""
    return {
        "sample": sample_root / "sf0.001",
        "rough": write_tables(
            tmp_path_factory.mktemp("rough"), **generate_dirty_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), with_dimensions=False),
    }


@pytest.fixture
def make_tables(tmp_path: Path) -> Callable[..., Path]:
    """Return a factory that writes rows to a new warehouse directory; see :func:`tests.tables.write_tables`."""
    counter = itertools.count()
    return lambda **tables: write_tables(tmp_path / f"raw-{next(counter)}", **tables)
