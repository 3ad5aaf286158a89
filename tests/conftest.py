"""Spark session and data directory fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tests.shops import generate_edge_case_tables, write_data_folder
from tillwork import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tillwork tests",
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "4g",
            # Tests run many tiny queries, so the JVM's optimising JIT compiler isn't worth its cost.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that mimics large-data plans: no auto-broadcast or partition coalescing.

    Its time zone has a large UTC offset and DST transitions at midnight.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    return session


def sample_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_shop():
    return sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def sample_shop():
    return sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_shop():
    return sample_data_path("sf0.1")


@pytest.fixture
def address(spark, tmp_path_factory):
    """Return the JDBC URL of a new embedded Derby database."""
    db_dir = tmp_path_factory.mktemp("derby")
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(db_dir / "derby.log")
    )
    return f"jdbc:derby:{db_dir / 'database'};create=true"


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def shops(spark, strained, sample_shop, odd_shop, empty_shop):
    """Return (session, data directory) pairs for the sample, edge-case and empty datasets."""
    return {
        "sample": (spark, sample_shop),
        "odd": (strained, odd_shop),
        "empty": (spark, empty_shop),
    }


@pytest.fixture(params=["sample", "odd", "empty"])
def any_shop(request, shops):
    return shops[request.param]
