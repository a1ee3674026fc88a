import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from eventfold.session import build_session
    session = build_session("local[*]", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
