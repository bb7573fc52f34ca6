import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tests import helpers


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="tijera-test-ckpt-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tijera-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture()
def tmp_root():
    return tempfile.mkdtemp(prefix="tijera-test-")


@pytest.fixture(scope="session")
def compare():
    return helpers.compare_with_sql
