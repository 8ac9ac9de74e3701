import os

import pytest

from pnlforge.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "pnlforge-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def sf01(data_dir) -> str:
    return f"{data_dir}/sf0.01"
