import os
from pathlib import Path

import pytest

from salesrefine.operators import screening
from salesrefine.session import build_session
from salesrefine.warehouse import Warehouse
from tests import odd_data
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with automatic broadcast joins disabled and a time zone that observes DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture
def screened(monkeypatch):
    """Enable key prefiltering regardless of input size."""
    monkeypatch.setattr(screening, "SCREENED_FROM_BYTES", 0)


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    """Return a directory of realistic raw tables and landing files."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Return a directory of small edge-case tables and files with nulls, duplicates, ties and malformed values."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), odd_data.tables(), odd_data.files()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})
