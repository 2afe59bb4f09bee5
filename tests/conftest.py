"""Shared fixtures for the Spark session and input directories."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cohortgauge.session import build_session
from tests import made_up
from tests.settings import changed_settings, planned_as_if_large


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark configuration for one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            changed_settings(spark, {key: value})
        )


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force the large-input code paths for one test."""
    with planned_as_if_large(spark):
        yield


@pytest.fixture(scope="session")
def study_tables() -> str:
    """Return the path to the medium synthetic dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_study_tables() -> str:
    """Return the path to the largest synthetic dataset, for statistical accuracy tests."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    """Write a small dataset with nulls, duplicates, ties, boundary dates and one hot key."""
    return made_up.write_inputs(
        tmp_path_factory.mktemp("awkward"), made_up.awkward_tables(seed=1)
    )


@pytest.fixture(params=["study_tables", "awkward_tables"])
def tables(request) -> str:
    """Parametrize a test over the medium and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def deliver(tmp_path_factory) -> Callable[..., str]:
    """Return a function that writes input rows to a new directory, leaving other inputs empty."""
    return lambda **rows: made_up.write_inputs(tmp_path_factory.mktemp("inputs"), rows)
