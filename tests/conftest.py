import os
import tempfile

import pytest

from sparklab.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sparklab-test-")
    session = build_session(
        "local[4]", shuffle_partitions=8,
        **{"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
           "spark.driver.memory": "4g"})
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")
