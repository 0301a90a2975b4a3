import os
import tempfile

import pytest

from tillwise.session import STORE_CONF, build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("tillwise-tests", master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set(STORE_CONF, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
