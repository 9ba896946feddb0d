import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return data_root()


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("starcube-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    shared = session.conf.get("spark.checkpoint.dir", None)
    if session.sparkContext.getCheckpointDir() is None:
        # Tests run on one machine; a cluster names a shared folder instead.
        session.sparkContext.setCheckpointDir(
            shared or tempfile.mkdtemp(prefix="starcube-ckpt-", dir="/tmp"))
    yield session
