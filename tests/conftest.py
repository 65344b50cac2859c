import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from prosopo.sources.tables import RAW_TABLES


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = (SparkSession.builder.master("local[4]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.checkpoint.dir", scratch)
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(scratch)
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def make_tables(spark, odd_dir):
    """Writes the rows given per table (as dicts; other columns null) and returns their folder.

    Tables that aren't named are written too, without rows."""
    def make(**tables):
        folder = tempfile.mkdtemp(prefix="rows-", dir="/tmp")
        for name in RAW_TABLES:
            schema = spark.read.parquet(f"{odd_dir}/{name}.parquet").schema
            unknown = {c for row in tables.get(name, []) for c in row} - set(schema.names)
            assert not unknown, unknown
            rows = [tuple(row.get(c) for c in schema.names) for row in tables.get(name, [])]
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        return folder
    return make
