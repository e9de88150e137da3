import os
import tempfile

import pytest

from shelfwise.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shelfwise-test-")
    session = build_session(
        "shelfwise-tests", master="local[8]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": scratch + "/checkpoints",
              "spark.shelfwise.outputDir": scratch + "/output"})
    yield session


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="shelfwise-scratch-")


@pytest.fixture(scope="session")
def sf001():
    return data_root() + "/sf0.001"


@pytest.fixture(scope="session")
def sf01():
    return data_root() + "/sf0.01"


@pytest.fixture(scope="session")
def odd():
    return data_root() + "/odd"
