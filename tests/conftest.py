import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    from tidemark.session import build_session

    active = SparkSession.getActiveSession()
    if active is None:
        active = build_session("local[*]", 8)
    active.sparkContext.setLogLevel("ERROR")
    if active.sparkContext.getCheckpointDir() is None and active.conf.get("spark.checkpoint.dir", None) is None:
        active.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    return active
