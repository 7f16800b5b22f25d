import logging
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from airstats.session import using_settings
from airstats.warehouse.targets import open_warehouse
from airstats.workspace import BROADCAST_BYTES_SETTING
from tests.awkward import write_edge_case_snapshot
from tests.support import require_sample_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A time zone with daylight saving time exposes any use of the session time zone on naive timestamps.
    # Failed tasks are retried, as on a cluster. All tests share Spark's codegen cache.
    session = (
        SparkSession.builder.master("local[*,2]")
        .appName("airstats-tests")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the folder containing the sf0.001, sf0.01 and sf0.1 snapshots."""
    return require_sample_data()


@pytest.fixture(scope="session")
def awkward_snapshot(tmp_path_factory):
    """Write a small snapshot of edge-case rows and return its path."""
    return write_edge_case_snapshot(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["broadcast", "salted"])
def join_strategy(request, spark):
    """Run a test twice: with broadcast joins enabled, and with them disabled to force salted joins."""
    no_broadcast_conf = {
        BROADCAST_BYTES_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with using_settings(spark, no_broadcast_conf if request.param == "salted" else {}):
        yield request.param


@pytest.fixture
def log(caplog):
    """Capture the library's logs at INFO level and above."""
    caplog.set_level(logging.INFO, logger="airstats")
    return caplog


@pytest.fixture(scope="session")
def database(spark, tmp_path_factory):
    """Return connection options for an in-memory Derby database embedded in Spark's JVM."""
    error_log = tmp_path_factory.mktemp("derby") / "errors.log"
    spark.sparkContext.setSystemProperty("derby.stream.error.file", str(error_log))
    return {"url": "jdbc:derby:memory:warehouse;create=true"}


@pytest.fixture
def new_target(spark, tmp_path, database):
    """Return a factory that opens a not-yet-created warehouse table of a given type."""

    def make_target(kind="parquet"):
        name = f"stats_{uuid4().hex[:8]}"
        if kind == "jdbc":
            return open_warehouse(spark, name, "jdbc", options=database)
        if kind == "connector":
            # Referenced by class name, the JDBC source is treated as a generic connector with only save modes.
            source = (
                "org.apache.spark.sql.execution.datasources.jdbc.JdbcRelationProvider"
            )
            options = {**database, "createTableColumnTypes": "airport VARCHAR(3)"}
            return open_warehouse(
                spark, name, source, options=options, journal=str(tmp_path / name)
            )
        if kind in ("day", "month"):
            return open_warehouse(spark, str(tmp_path / name), divide_by=kind)
        return open_warehouse(spark, str(tmp_path / name), kind)

    return make_target
