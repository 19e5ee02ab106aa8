import os
from pathlib import Path

import pytest

from jobtide.session import build_session
from jobtide.sources import scratch
from tests.builders import write_tables
from tests.odd_tables import generate_edge_case_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    scratch.cleanup_scratch(session)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a generated dataset with about 1,800 postings and many dirty values."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="class")
def nothing_fits(spark):
    """Disable size-based broadcast joins to exercise the code paths for large datasets."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("jobtide.operators.scale.BROADCAST_BYTES", -1)
        yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
