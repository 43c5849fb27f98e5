import os

import pytest

from ledgerlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[2]", shuffle_partitions=8, **{"spark.driver.memory": "16g"})


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
