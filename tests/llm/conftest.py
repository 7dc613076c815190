import pytest

from ratecraft.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", app_name="corpus-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
