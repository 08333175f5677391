"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from starwright.session import start_session
from starwright.storage.scratch import Scratch
from starwright.storage.warehouse import Warehouse
from tests.rough_data import write_dirty_copy
from tests.support import MULTI_PARTITION_CONF, configured

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving time to catch time-zone-dependent results.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_dir(data_dir, tmp_path_factory):
    """Copy the smallest extracts, adding extreme values, duplicates and a heavily versioned key."""
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(data_dir / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_space:
        yield scratch_space


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def many_tasks(spark):
    """Force multiple partitions and shuffle joins on small data, to mimic execution at scale."""
    with configured(spark, MULTI_PARTITION_CONF):
        yield
