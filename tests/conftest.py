import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrame, SparkSession

from hearthcast.session import session_builder, settings_changed
from tests.awkward import awkward_sources
from tests.builders import write_sources

_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"

LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        session_builder()
        .master("local[4]")
        .config("spark.driver.memory", "4g")
        # On tables this small, the optimizing JIT compiler costs more time than it saves.
        .config("spark.driver.extraJavaOptions", _FAST_JIT_OPTIONS)
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def configure(spark) -> Iterator:
    """Yield a function that overrides a Spark config value for the rest of the test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            settings_changed(spark, {key: value})
        )


@pytest.fixture
def as_if_large(configure) -> None:
    """Disable partition coalescing and auto-broadcast joins to plan small inputs as large ones."""
    for key, value in LARGE_DATA_CONF.items():
        configure(key, value)


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the smallest generated dataset."""
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_sample() -> str:
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("awkward"), **awkward_sources())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return the path to a dataset whose tables are all empty except ``model_checkpoints``."""
    checkpoints = awkward_sources()["model_checkpoints"]
    return write_sources(
        tmp_path_factory.mktemp("empty"), model_checkpoints=checkpoints
    )


@pytest.fixture
def folder(request) -> str:
    """Resolve an indirectly parametrized fixture name to its dataset path."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def run_on(spark, tmp_path) -> Callable[..., DataFrame]:
    """Return a function that writes the given source rows and runs a job on them."""
    return lambda job, **sources: job(
        spark, write_sources(tmp_path / job.__name__, **sources)
    )
