import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tidewire import prepare


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tidewire-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewire-tests-"))
    prepare(session)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def make_frames(spark, values, start_seq=1, received_at="2026-08-09 16:22:55.251"):
    """Frames table rows from frame texts, one seq per text, in order."""
    rows = [(start_seq + i, received_at, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "seq bigint, received_at string, value string").selectExpr(
        "seq", "CAST(received_at AS timestamp) AS received_at", "value")
