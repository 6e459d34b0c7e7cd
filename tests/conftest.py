"""Shared fixtures: a Spark session, the sample tables, and small edge-case tables."""

import os
import uuid

import pytest

from tests.helpers import connect
from tests.odd_tables import write_edge_case_tables
from turnwise.cli import main
from turnwise.operators import audio
from turnwise.session import build_session
from turnwise.streaming import clips


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect(data_dir)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture
def run(spark, tmp_path, odd_dir):
    """Run a CLI command, expanding ~ to the test's temp directory and @ to the edge-case table directory."""
    path_substitutions = str.maketrans({"~": str(tmp_path), "@": odd_dir})
    return lambda command: main(
        [arg.translate(path_substitutions) for arg in command.split()]
    )


@pytest.fixture
def remote_path(spark, tmp_path):
    """Expose the test's temp directory through a ViewFS URI that only Hadoop can resolve."""
    mount_table = f"m{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./shared", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/shared"


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
