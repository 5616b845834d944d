import os
import time

import pytest

os.environ.setdefault("TZ", "UTC")
time.tzset()


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from innkeep.session import builder

    s = builder("innkeep-tests", master="local[4]", partitions=8).config(
        "spark.driver.memory", "4g"
    ).getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def tables_root():
    return data_root()
