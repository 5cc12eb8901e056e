import os
from pathlib import Path

import pytest

from tests.hostile_data import write_tables
from tickflow.plans.cuts import MIN_ROWS_SETTING
from tickflow.plans.scratch import scratch_scope
from tickflow.session import build_session

# The suite runs many small tests, so favour fast JIT compilation over optimised code.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tickflow-tests",
        "local[8]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.driver.defaultJavaOptions": JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    with scratch_scope(session):
        yield session
    session.stop()


@pytest.fixture
def sliced(spark):
    """Lower the row threshold so that small test tables are sliced like large ones."""
    spark.conf.set(MIN_ROWS_SETTING, "2")
    yield
    spark.conf.unset(MIN_ROWS_SETTING)


@pytest.fixture(params=["whole", "sliced"])
def any_slicing(request):
    """Run a test both with and without window slicing."""
    if request.param == "sliced":
        request.getfixturevalue("sliced")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), empty=True)
