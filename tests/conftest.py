import os
from pathlib import Path

import pytest

from hazelake import Lake, build_session
from hazelake.sources.scratch import Scratch
from tests.hostile import write_adversarial_snapshot


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone with different DST rules, which must not affect results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Fail on implicit cross joins.
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Thousands of tiny jobs run faster without the optimizing JIT and detailed explain plans.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
    }
    # Retry failed tasks, as on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory that contains the sample snapshots."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    """Write a small adversarial snapshot with ties, duplicates, nulls and boundary values."""
    return write_adversarial_snapshot(tmp_path_factory.mktemp("hostile"))


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_space:
        yield scratch_space


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))
