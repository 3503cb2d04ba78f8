import os
import tempfile

import pytest

from sluice.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session("sluice-tests")


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def tmp_root():
    return tempfile.mkdtemp(prefix="run-test-", dir="/tmp")
