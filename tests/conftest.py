import os
import tempfile

import pytest

from callpulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "callpulse-tests", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="callpulse-tests-"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
