"""Spark session defaults, shared scratch storage and common job utilities."""

from __future__ import annotations

import io
import itertools
import tempfile
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from posmart.sources.files import HadoopFileSystem, literal_path

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

_DEFAULTS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Number of sketches a task holds in memory before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
}

# Spark sizes tasks by compressed bytes. A receipt line takes about 10 bytes in Parquet and 45 in a
# shuffle, but 250 in memory. These sizes keep a task near a million rows, which it can sort without spilling.
_CLUSTER_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

# A task reads at most 16 files, and Spark only sorts a partitioned write once 17 output files are open.
_CONCURRENT_WRITE_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.maxConcurrentOutputFileWriters": "17",
}

# Start high because the cluster may still be scaling up when a job starts. AQE coalesces small partitions.
_CLUSTER_PARTITIONS = 2000
# Streaming state partitions are never coalesced, and each task reports a metric for every partition.
_CLUSTER_STATE_PARTITIONS = 32

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ADAPTIVE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SOURCES_ARCHIVE = "posmart-sources.zip"
_ship_library_lock = threading.Lock()
_session_scratch_folders: list[str] = []


def start_session(app_name: str = "posmart") -> SparkSession:
    """Get or create a Spark session and apply this library's defaults."""
    return configure_session(SparkSession.builder.appName(app_name).getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply this library's defaults without overriding existing session settings."""
    cores = spark.sparkContext.defaultParallelism
    if _is_local(spark):
        return set_defaults(spark, {**_DEFAULTS, _SHUFFLE_PARTITIONS_KEY: str(cores)})
    if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        num_adaptive = max(_CLUSTER_PARTITIONS, 4 * cores)
        num_fixed = max(_CLUSTER_STATE_PARTITIONS, cores)
        set_defaults(
            spark,
            {
                _ADAPTIVE_PARTITIONS_KEY: str(num_adaptive),
                _SHUFFLE_PARTITIONS_KEY: str(num_fixed),
            },
        )
    return set_defaults(spark, {**_DEFAULTS, **_CLUSTER_DEFAULTS})


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> SparkSession:
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def create_concurrent_write_session(spark: SparkSession) -> SparkSession:
    """Clone the session with concurrent writers enabled, so a task writes its date partitions without sorting.

    The original session is not modified, since other jobs may be planning writes in it.
    """
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), _CONCURRENT_WRITE_CONF
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions for a batch job."""
    return int(
        spark.conf.get(_ADAPTIVE_PARTITIONS_KEY, None)
        or spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    )


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new path under ``spark.checkpoint.dir``, which all executors share, for data that outlasts a job."""
    _session_scratch_folders.append(folder := _new_shared_path(spark, label))
    return folder


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch data created in the block. Results must be consumed inside the block."""
    initial_count = len(_session_scratch_folders)
    try:
        yield
    finally:
        while len(_session_scratch_folders) > initial_count:
            HadoopFileSystem(spark).remove_own(_session_scratch_folders.pop())


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates lineage in a way that survives executor loss. It also gives the planner accurate
    size statistics, so the result is only broadcast if it is small.
    """
    return _materialize_to_parquet(rows, new_scratch_folder(rows.sparkSession, label))


class ScratchSpace:
    """Context manager that stores a job's intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = _new_shared_path(spark, label)
        self._numbers = itertools.count()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        HadoopFileSystem(self._spark).remove_own(self._folder)

    def path(self, label: str) -> str:
        return f"{self._folder}/{label}-{next(self._numbers)}"

    def store(self, rows: DataFrame, label: str) -> DataFrame:
        """Like :func:`materialize`, but also clean up upstream shuffle files immediately."""
        with _temporary_conf_default(self._spark, _SHUFFLE_CLEANUP_KEY, "true"):
            return _materialize_to_parquet(rows, self.path(label))


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors so Python workers can import it without installing it."""
    with _ship_library_lock:
        if any(
            file.endswith(_SOURCES_ARCHIVE) for file in spark.sparkContext.listFiles
        ):
            return
        package_dir = Path(__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        archive_path = f"{_new_shared_path(spark, 'sources')}/{_SOURCES_ARCHIVE}"
        HadoopFileSystem(spark).write_bytes(archive_path, buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small metadata DataFrame (files, feeds, tables) via Arrow, so no Python worker is needed."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently, wait for all of them and return their results."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def _new_shared_path(spark: SparkSession, label: str) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="posmart-"))
        root = sc.getCheckpointDir()
    return HadoopFileSystem(spark).new_folder(
        f"{root.rstrip('/')}/posmart-{sc.applicationId}/{label}-"
    )


def _materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(folder))


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, key: str, value: str
) -> Iterator[None]:
    was_set = spark.conf.get(key, None) is not None
    set_defaults(spark, {key: value})
    try:
        yield
    finally:
        if not was_set:
            spark.conf.unset(key)


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
