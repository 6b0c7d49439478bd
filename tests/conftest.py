import os
from pathlib import Path

import pytest
from hypothesis import Phase, settings

from tests.awkward_shop import write_edge_case_dataset
from tillroll.session import create_session_builder

JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

# Each example runs a Spark job over many values, so a few are enough. Skip shrinking, which would take minutes.
settings.register_profile(
    "spark",
    max_examples=10,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a time zone with DST, since results must not depend on the session time zone."""
    session = (
        create_session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Europe/London")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        # The tests run thousands of tiny jobs, where JIT compilation costs more than execution.
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {scale_factor}/",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def sample_shop() -> str:
    """Return the path to a sample dataset of realistic size and shape."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    """Return the path to a dataset with 10x the customers, which limits noise in monthly revenue to a few percent."""
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    """Return the path to a small edge-case dataset with many nulls, ties, duplicates and invalid values."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["awkward_shop", "sample_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)
