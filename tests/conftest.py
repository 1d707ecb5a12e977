import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pitchledger.distributed.ordered import MAX_WINDOW_ROWS_KEY
from pitchledger.session import build_session
from tests.awkward import write_edge_case_dataset
from tests.builders import write_dataset
from tests.naive_intake import LandingHistory


def pytest_addoption(parser):
    parser.addoption(
        "--exhaustive", action="store_true", help="run costly tests on every dataset"
    )


def pytest_collection_modifyitems(config, items):
    """Run ``costly`` tests (full loads or streams) only on the ``awkward`` dataset unless ``--exhaustive`` is set."""
    if config.getoption("--exhaustive", default=False):
        return
    deselected = [
        test
        for test in items
        if "costly" in test.keywords and test.callspec.params["dataset"] != "awkward"
    ]
    config.hook.pytest_deselected(items=deselected)
    items[:] = [test for test in items if test not in deselected]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """A dataset of about 300 matches with typical data quality issues."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    """A dataset of about 3,000 matches, large enough for model evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """A small edge-case dataset with nulls, duplicates, ties, unusual text and a hot key with a third of the rows."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def dataset(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def history(dataset) -> LandingHistory:
    return LandingHistory(dataset)


@pytest.fixture
def tiny_windows(spark) -> Iterator[None]:
    """Lower the window row limit so that any group of more than a few rows counts as too large for one task."""
    spark.conf.set(MAX_WINDOW_ROWS_KEY, "4")
    yield
    spark.conf.unset(MAX_WINDOW_ROWS_KEY)
