import pytest

from ratecraft.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", app_name="ratecraft-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
