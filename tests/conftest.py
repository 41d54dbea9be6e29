import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from creditflow.session import build_session

    checkpoints = tempfile.mkdtemp(prefix="creditflow-tests-")
    session = build_session("local[8]", "creditflow-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": checkpoints,
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"
