import os
import tempfile

import pytest

from snapline.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=8, checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    # A fresh warehouse per test session: every load is built from scratch.
    s.conf.set("snapline.warehouse.root", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"
