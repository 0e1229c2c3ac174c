"""Shared fixtures for the Spark session and test data directories."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from millrace.session import build_session, session_settings
from millrace.sources.schemas import TABLES
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("millrace tests", "local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session settings for the rest of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))


@pytest.fixture
def as_if_large(configure) -> None:
    """Disable broadcast joins and partition coalescing so small tables exercise the large-table code paths."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def tiny_cells(monkeypatch) -> None:
    """Shrink ordered-scan cells so a few rows cross cell boundaries at multiple levels."""
    monkeypatch.setattr("millrace.plans.scans.ROW_CELL_BITS", 2)
    monkeypatch.setattr("millrace.plans.scans.SUMMARY_CELL_BITS", 3)


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory) -> str:
    """Return a directory of small tables containing edge-case rows."""
    data_dir = tmp_path_factory.mktemp("odd")
    for name, schema in TABLES.items():
        write_table(data_dir / f"{name}.parquet", EDGE_CASE_TABLES[name], schema)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory) -> str:
    """Return a directory of empty tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in TABLES.items():
        write_table(data_dir / f"{name}.parquet", [], schema)
    return str(data_dir)


@pytest.fixture
def output(tmp_path) -> str:
    """Return a temporary path for a job's output."""
    return str(tmp_path / "output")
