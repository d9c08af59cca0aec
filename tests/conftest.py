import os
from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from stillwatch.operators.joins import BROADCAST_LIMIT_SETTING
from stillwatch.runtime import session_settings
from stillwatch.sources.tables import SCHEMAS
from tests import made_up
from tests.support import write_tables

CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.stillwatch.statePartitions", "2")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC -Xmn768m")
        .config("spark.buffer.pageSize", "2m")
        # On tables this small, query planning and codegen dominate the run time.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # The local file system has atomic renames and is already checksummed by Hadoop.
        .config(
            "spark.sql.streaming.checkpointFileManagerClass", CHECKPOINT_FILE_MANAGER
        )
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Results must be in UTC regardless of the session time zone, so test with a non-UTC one.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
    )
    # Start Spark outside the repository so that, as on a cluster, workers cannot import the package.
    with chdir(tmp_path_factory.mktemp("work")):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def fleet():
    """Data directory with tables for about a hundred cameras."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_fleet():
    """Data directory with tables for about a thousand cameras."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_fleet(spark, tmp_path_factory):
    """Data directory with tables for a few synthetic cameras that cover the edge cases."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables(spark)
    )


@pytest.fixture(scope="session")
def empty_fleet(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture(params=["fleet", "odd_fleet"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins to simulate cluster-scale tables that are too large to broadcast."""
    thresholds = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, thresholds):
        yield
