"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from nightledger.operators.skew import HOT_KEY_ROWS_SETTING
from nightledger.runtime import session_builder
from nightledger.warehouse.store import Warehouse
from tests.support import SMALL_HOT_KEY_ROWS, write_tables
from tests.tangled import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        # Results must not depend on the session time zone, so test with an unusual one.
        .config("spark.sql.session.timeZone", "Australia/Lord_Howe")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("tangled"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def small_hot_keys(spark):
    """Lower the hot key threshold to a few dozen rows so that small tables trigger skew handling."""
    spark.conf.set(HOT_KEY_ROWS_SETTING, SMALL_HOT_KEY_ROWS)
    yield
    spark.conf.unset(HOT_KEY_ROWS_SETTING)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
