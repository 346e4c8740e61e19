import os
from pathlib import Path

import pytest

from claimbook.session import build_session
from claimbook.sources.extracts import SCHEMAS
from claimbook.sources.schema import Schema
from tests.awkward_data import generate_edge_case_extracts
from tests.support import write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run many tiny jobs, so the JVM's optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def schema(spark, tmp_path):
    """Return an empty schema in a temporary directory."""
    return Schema(spark, str(tmp_path / "schema"))


@pytest.fixture(scope="session")
def sample_data():
    """Return the path to the sample extracts, at a scale factor where every report is non-empty."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    """Write small extracts with many nulls, ties, boundary values and malformed strings."""
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_extracts()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """Write every extract with zero rows."""
    return write_extracts(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )
