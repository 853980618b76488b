"""Spark session configuration, shared scratch storage, and concurrent execution of independent Spark actions."""

import re
import sys
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.errors import InvalidRequest
from ledgerloom.sources.files import Folder, TemporaryFolder, escape_glob

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 16

INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
TABLE_BYTES_PER_PARTITION = 128 * 2**20
# Above this limit, tracking shuffle blocks costs more than spilling larger partitions.
MAX_SHUFFLE_PARTITIONS = 50_000

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
# Spark estimates table size from compressed file size, prorated across columns, so the keys of millions of rows can be
# estimated at a few megabytes. Every query that joins them would then collect them to the driver for a broadcast.
MAX_AUTO_BROADCAST_BYTES = 2**20

# Settings required for correct results or skew handling. Applied to every session passed to the library.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The default INT96 encoding has no statistics, which prevents data skipping for filters on loaded_at.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Tuning defaults, applied unless the session already sets them.
PREFERRED_SETTINGS = {
    # Spark detects skew by compressed size, and the rows of a hot key compress unusually well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
    # Parsing a megabyte of compressed payloads is enough work to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    # Listing a month or two of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100",
    # Lets a task that writes to a single output partition skip the sort on the partition columns.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    # The JVM doesn't JIT-compile methods above this size, and the widest checks would generate one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Arrow batches are held off-heap twice: once in the executor and once in its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# Static settings that can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
}


class _ScratchScope:
    """Tracks the folders of the current `scratch_scope`. They are omitted when code is pickled for a task."""

    def __init__(self) -> None:
        self.folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
            "scratch_scope", default=None
        )

    def __reduce__(self) -> tuple:
        return type(self), ()


_SCRATCH_SCOPE = _ScratchScope()


def start_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session, or return the active one. Leave `master` unset under spark-submit."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return configure_session(active_session)
    builder = SparkSession.builder.appName("ledgerloom").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a session. Every source calls this when it is opened."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    if _parse_bytes(spark.conf.get(BROADCAST_SETTING)) > MAX_AUTO_BROADCAST_BYTES:
        spark.conf.set(BROADCAST_SETTING, str(MAX_AUTO_BROADCAST_BYTES))
    # Pickle Python helpers by value so that executors don't need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return spark


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces the small ones."""
    return int(
        spark.conf.get(INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def scale_shuffle_partitions(spark: SparkSession, table_bytes: int) -> None:
    """Increase the shuffle partition count if it is too low for a table of this size. It is never decreased."""
    target_partitions = min(
        table_bytes // TABLE_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
    )
    if target_partitions and target_partitions > shuffle_partitions(spark):
        spark.conf.set(INITIAL_PARTITIONS_SETTING, str(target_partitions))


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by spark.checkpoint.dir."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise InvalidRequest(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="ledgerloom-")
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder in shared storage that is deleted when the application or enclosing `scratch_scope` exits."""
    return _create_scoped_temp_folder(spark, prefix).uri


def _create_scoped_temp_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, shared_folder(spark), prefix)
    if (scope := _SCRATCH_SCOPE.folders.get()) is not None:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created inside the block on exit, so they don't accumulate in long-running jobs."""
    created_folders: list[TemporaryFolder] = []
    token = _SCRATCH_SCOPE.folders.set(created_folders)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.folders.reset(token)
        for folder in created_folders:
            folder.remove()


def checkpoint(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialise a DataFrame as Parquet in shared storage, where it survives executor loss.

    Unlike `DataFrame.checkpoint`, Parquet supports column pruning and gives Spark accurate size statistics.
    """
    return _write_and_read(
        df, create_scratch_folder(df.sparkSession, "rows"), partition_by
    )


def checkpoint_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of a multi-step job and delete its intermediate scratch folders."""
    path = create_scratch_folder(spark, "rows")
    with scratch_scope():
        return _write_and_read(compute(), path)


class RollingCheckpoint:
    """Checkpoints the state of an iterative job. Each checkpoint is deleted as soon as the next one is written."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        previous, self._folder = self._folder, _create_scoped_temp_folder(
            df.sparkSession, "pass"
        )
        checkpointed_df = _write_and_read(df, self._folder.uri)
        if previous is not None:
            previous.remove()
        return checkpointed_df

    def size(self) -> int:
        """Return the size of the latest checkpoint in bytes."""
        return self._folder.size_of()

    def discard(self) -> None:
        """Delete the latest checkpoint. Call this only once nothing reads from it."""
        self._folder.remove()
        self._folder = None


def _write_and_read(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    spark = df.sparkSession
    writer = df.write.mode("append")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    scale_shuffle_partitions(spark, Folder(spark, path).size_of())
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small tables don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        # Each thread needs its own copy of the caller's job group and scratch scope.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
