import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from quartermill.workspace import make_unique_name
from tests import awkward
from tests.support import get_sample_dataset_path, start_session, write_dataset


def pytest_configure() -> None:
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = start_session(tmp_path_factory.mktemp("warehouse"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a sample dataset with realistic size and data quality issues."""
    return get_sample_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_rows(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small dataset of mostly ties, duplicates, nulls and boundary cases; return its path."""
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
    )


@pytest.fixture(params=["sample", "awkward_rows"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case dataset paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def database() -> str:
    """Return a unique database name without creating the database."""
    return make_unique_name("test")
