import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ["raw_lines", "log_records", "pattern_hits", "ranked_patterns", "seed_patterns"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="logmotifs-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("logmotifs-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return tables_dir("odd")
