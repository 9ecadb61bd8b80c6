"""Shared fixtures: a local Spark session and the sample data directories."""

import os
from functools import partial
from pathlib import Path

import pytest

from tests.crowded_shop import RandomShopGenerator
from tests.shops import write_shop
from tests.support import Run, run_jobs_concurrently, selected_jobs, settings
from tillflow.operators.sizing import MIN_BLOCK_ROWS_SETTING
from tillflow.session import build_session

# Treat every skewed key as a hot key, even if it has very few rows.
SMALL_BLOCK_CONF = {MIN_BLOCK_ROWS_SETTING: "4"}


def pytest_addoption(parser):
    parser.addoption(
        "--shop-seed", type=int, default=1, help="seed of the random crowded shop"
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tillflow tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # A zone with DST and a half-hour offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def crowded(spark, tmp_path_factory, pytestconfig) -> str:
    return write_shop(
        tmp_path_factory.mktemp("crowded"),
        **RandomShopGenerator(pytestconfig.getoption("shop_seed")).tables()
    )


@pytest.fixture
def split_hot_keys(spark):
    with settings(spark, SMALL_BLOCK_CONF):
        yield


@pytest.fixture(scope="session", params=["sample", "crowded"])
def runs(request, spark, tmp_path_factory):
    """Run the selected jobs on the sample data with default settings and on the skewed data with hot-key splitting."""
    input_dir = request.getfixturevalue(request.param)
    with settings(spark, SMALL_BLOCK_CONF if request.param == "crowded" else {}):
        return run_jobs_concurrently(
            spark, input_dir, selected_jobs(request), tmp_path_factory.mktemp("runs")
        )


@pytest.fixture
def run(runs, job) -> Run:
    return runs[job].result()


@pytest.fixture
def make_shop(spark, tmp_path):
    return partial(write_shop, tmp_path / "export")


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
