import os
import tempfile

import pytest

from sunlit.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8, driver_memory="8g")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sunlit-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_folder(data_root):
    return os.path.join(data_root, "sf0.01")
