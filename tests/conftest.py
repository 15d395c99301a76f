import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("castbook-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="castbook-tests-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def out_dir():
    return tempfile.mkdtemp(prefix="castbook-out-")


def landed(spark, lines, file_name="landing/2026-01-02/credits-test.tsv", landed_at="2026-01-02 03:04:05"):
    """A landing table holding ``lines`` as one file's lines."""
    rows = []
    offset = 0
    for line in lines:
        rows.append((file_name, offset, line, landed_at))
        offset += len(line.encode("utf-8")) + 1
    df = spark.createDataFrame(rows, "file_name string, byte_offset long, value string, landed_at string")
    return df.selectExpr("file_name", "byte_offset", "value", "CAST(landed_at AS TIMESTAMP) AS landed_at")
