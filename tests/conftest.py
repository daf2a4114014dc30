import os
from pathlib import Path

import pytest

from tallymart.session import session_builder
from tallymart.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST, since no result may depend on the time zone."""
    mount_uri = tmp_path_factory.mktemp("mounted").as_uri()
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.hadoop.fs.viewfs.mounttable.cluster.link./data", mount_uri)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_extracts(tmp_path_factory.mktemp("awkward"), seed=7)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_edge_case_extracts(
        tmp_path_factory.mktemp("empty"), seed=0, empty=True
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "ware house")


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "in box"
    folder.mkdir()
    return folder
