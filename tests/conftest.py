import os
from pathlib import Path

import pytest

from compclose.session import local_session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=8, app="compclose-tests")
    yield s


@pytest.fixture(scope="session")
def root() -> Path:
    return data_root()
