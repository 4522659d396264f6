import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from reelstat.session import build_session
    session = build_session(master="local[4]", app_name="reelstat-tests", shuffle_partitions=8,
                            **{"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    from tests.compare import data_root
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def small_duck(small_root):
    from tests.compare import duck
    return duck(small_root)


@pytest.fixture(scope="session")
def odd_root():
    from tests.compare import data_root
    return data_root("odd")


@pytest.fixture(scope="session")
def odd_duck(odd_root):
    from tests.compare import duck
    return duck(odd_root)
