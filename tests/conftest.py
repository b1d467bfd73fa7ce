import os

import pytest

from saldora.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="saldora-tests")
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SF", "sf0.01"))
