import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    out = tempfile.mkdtemp(prefix="featurelab-tests-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("featurelab-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("featurelab.output.root", os.path.join(out, "tables"))
    )
    session = builder.getOrCreate()
    session.conf.set("featurelab.output.root", os.path.join(out, "tables"))
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(out, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="featurelab-out-")
