import os

import pytest
from pyspark.sql import SparkSession

from posmart.plans.load import load_uploads
from posmart.session import configure_session
from posmart.sources.warehouse import Warehouse
from tests import awkward
from tests.builders import FakeLandingBucket

pytest.register_assert_rewrite("tests.sql_check")

# The suite runs thousands of tiny jobs that are too short to benefit from the optimising JIT compiler.
SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

# In local mode, small-file overhead dominates the cost of a date-partitioned table, so list files
# on the driver instead of in a Spark job, and skip writing checksum files.
SMALL_FILE_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.fs.file.impl.disable.cache": "true",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SMALL_FILE_SETTINGS)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", SHORT_JOB_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return configure_session(session)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def bucket(spark, tmp_path):
    return FakeLandingBucket(spark, tmp_path / "landing [a b+c]")


@pytest.fixture
def load(bucket, warehouse):
    """Return a function that loads notified uploads (into ``warehouse`` by default) and returns the report rows."""

    def run_load(*notifications, into=warehouse, settings_folder=None):
        return sorted(
            load_uploads(
                bucket.notices(*notifications), into.folder, settings_folder
            ).collect()
        )

    return run_load


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_extract(data_folder):
    return f"{data_folder}/sf0.001"


@pytest.fixture(scope="session")
def medium_extract(data_folder):
    return f"{data_folder}/sf0.01"


@pytest.fixture(scope="session")
def awkward_extract(tmp_path_factory):
    return awkward.write_extract(
        tmp_path_factory.mktemp("awkward"), awkward.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory):
    return awkward.write_extract(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def extract(request):
    """Return the directory of the extract selected by indirect parametrization."""
    return request.getfixturevalue(f"{request.param}_extract")
