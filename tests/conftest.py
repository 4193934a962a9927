import os
import shutil
import tempfile

import pytest

from storeledger.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="storeledger-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="storeledger-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    path = tempfile.mkdtemp(prefix="storeledger-test-")
    yield path
    shutil.rmtree(path, ignore_errors=True)
