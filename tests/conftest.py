import os
from pathlib import Path

import pytest

from logweir.session import session_builder
from tests.awkward import generate_edge_case_tables, write_tables

PLAIN_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark():
    """Yield a SparkSession in a time zone with daylight saving time; results must not depend on the time zone."""
    session = (
        session_builder("logweir tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        # Disable the optimizing JIT compiler: its overhead outweighs the gain for hundreds of tiny jobs.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        # On a local disk, these settings avoid forking a process for every streaming checkpoint file.
        .config("spark.sql.streaming.checkpointFileManagerClass", PLAIN_FILE_MANAGER)
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
        # Allow more stage retries, as the recovery tests lose shuffle output far more often than a cluster would.
        .config("spark.stage.maxConsecutiveAttempts", "100")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())
