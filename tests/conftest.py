import os
from pathlib import Path

import pytest

from flatlake.session import start_session
from flatlake.sources.tables import read_vocabulary

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = start_session("flatlake-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, data_root) -> str:
    """Return each dataset directory: standard data, then edge cases with extra nulls and duplicate rows and keys."""
    dataset_dir = data_root / request.param
    if request.param == "odd" and not dataset_dir.exists():
        pytest.skip("the test data has no folder of odd tables")
    return str(dataset_dir)


@pytest.fixture(scope="session")
def vocabulary(spark, data_root):
    return read_vocabulary(spark, str(data_root / "sf0.001"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings, and restore them after the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(settings):
    """Disable AQE partition coalescing and automatic broadcast joins so small inputs behave like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
