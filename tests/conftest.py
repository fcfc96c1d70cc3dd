import os
from pathlib import Path

import pytest

from pitwall.session import build_session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def feed_dir() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def small_feed_dir() -> str:
    return str(data_root() / "sf0.001")
