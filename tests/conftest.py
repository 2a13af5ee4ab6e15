"""Shared fixtures. TEST_DATA_DIR points to the directory containing sf0.001, sf0.01 and sf0.1."""

import os

import pytest

from tests.odd_tables import write_empty_tables, write_edge_case_tables
from trendloom.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(temp_dir / "work"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # A large, fractional-hour UTC offset exposes any dependence on local time.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    jvm_options = [
        # Short runs are faster without the optimising JIT compiler.
        "-XX:TieredStopAtLevel=1",
        "-XX:ReservedCodeCacheSize=512m",
        f"-Dderby.system.home={temp_dir}",
    ]
    session = local_session("tests", 3, spark_conf, jvm_options=jvm_options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor to its sample data directory."""
    root = os.environ["TEST_DATA_DIR"]
    return lambda scale_factor: f"{root}/sf{scale_factor}"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))
