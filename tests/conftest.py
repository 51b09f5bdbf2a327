import os
import re
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    root = tempfile.mkdtemp(prefix="enrichkit-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("enrichkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", root)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def text_shuffles(spark, capsys):
    """Counts the shuffles of a query that carry the titles' descriptions, with tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def count(df):
        capsys.readouterr()
        df.explain("formatted")
        nodes = capsys.readouterr().out.split("\n\n")
        return sum(re.match(r"\s*\(\d+\) Exchange\n", n) is not None and "description" in n for n in nodes)

    yield count
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
