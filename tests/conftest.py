import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from skyframes.session import build_session, ship_package


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app="skyframes-tests", shuffle_partitions=8)
    ship_package(session)
    yield session
    session.stop()
