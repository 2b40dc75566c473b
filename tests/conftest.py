from __future__ import annotations

import os
from contextlib import chdir
from pathlib import Path

import pytest

from siftwork.session import build_session
from siftwork.sources.storage import SHARED_FOLDER_SETTING
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    # Start Spark in a temporary directory so that, as on a cluster, Python workers cannot import the package.
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session("siftwork-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(SHARED_FOLDER_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic synthetic tables. Set TEST_SCALE to use another subdirectory, such as sf0.1."""
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_SCALE", "sf0.01")
    )


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(EDGE_CASE_ROWS, [])
    )


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
