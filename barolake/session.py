"""Spark session setup and utilities for shared scratch space, checkpointing and caching."""

import gc
import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from barolake.sources.storage import Storage

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

# Stored records expand 10 to 30 times as JSON text, so one split yields at most about 250 MB.
SMALL_SPLIT_BYTES = 8 * 2**20

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Jobs rerun many small plans, which overflow the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CACHED_PLAN_PARTITIONING_KEY = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_CLEANUP_RETRY_SECONDS = 2
_SETTINGS_LOCK = threading.Lock()
_SHIPPING_LOCK = threading.Lock()
_SHIPPED_APP_IDS: set[str] = set()


def get_spark(
    app_name: str = "barolake", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The default settings do not affect the library's results."""
    config = DEFAULT_SETTINGS | (settings or {})
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the current config of ``spark`` but none of its temporary views."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may fall back to a temporary folder; on a cluster the other machines could
    not see it.
    """
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="barolake-")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application, so that tasks can import it."""
    sc = spark.sparkContext
    with _SHIPPING_LOCK:
        if sc.applicationId in _SHIPPED_APP_IDS:
            return
        package_dir = Path(__file__).parent
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = f"{make_scratch_path(spark, package_dir.name)}.zip"
        Storage(spark).publish_bytes(zip_path, zip_buffer.getvalue())
        sc.addPyFile(zip_path)
        _SHIPPED_APP_IDS.add(sc.applicationId)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to shared storage to truncate its lineage. Survives executor loss."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(frame.sparkSession))
    return frame.checkpoint()


def set_aside(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet in the shared directory to truncate its lineage.

    This gives the planner the actual data size, whereas a checkpoint inherits its plan's size
    estimate. In an iterative self-join, that estimate is squared on every iteration, until
    computing it stalls the planner.
    """
    scratch_dir = make_scratch_path(frame.sparkSession, "step")
    frame.write.parquet(scratch_dir)
    return frame.sparkSession.read.schema(frame.schema).parquet(scratch_dir)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark deletes shuffle files that are no longer in use.

    Spark only deletes them once their plans are garbage collected, which can otherwise take half
    an hour. The JVM can take up to a second to see that Python has released a plan, so a second
    collection is scheduled in the background.
    """
    gc.collect()
    run_jvm_gc = spark._jvm.System.gc
    run_jvm_gc()
    retry_timer = threading.Timer(_SHUFFLE_CLEANUP_RETRY_SECONDS, run_jvm_gc)
    retry_timer.daemon = True
    retry_timer.start()


@contextmanager
def setting(spark: SparkSession, name: str, value: bool | int | str) -> Iterator[None]:
    """Override a config value during a brief call that captures it, such as starting a stream."""
    with _SETTINGS_LOCK:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, previous_value)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Cap the input split size within the block, for actions whose rows expand greatly in memory.

    A task that sorts or shuffles holds its rows in memory and spills what does not fit. Blocks may
    nest or overlap: only the one that lowered the session's setting restores it.
    """
    with _SETTINGS_LOCK:
        previous_value = spark.conf.get(_MAX_PARTITION_BYTES_KEY)
        max_partition_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        if needs_override := max_partition_bytes > SMALL_SPLIT_BYTES:
            spark.conf.set(_MAX_PARTITION_BYTES_KEY, SMALL_SPLIT_BYTES)
    try:
        yield
    finally:
        if needs_override:
            with _SETTINGS_LOCK:
                spark.conf.set(_MAX_PARTITION_BYTES_KEY, previous_value)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the ``with`` block. Lost partitions are recomputed.

    By default a cached plan keeps every shuffle partition, so a small batch on a large cluster
    would produce thousands of empty tasks. This lets adaptive query execution coalesce them.
    """
    with setting(frame.sparkSession, _CACHED_PLAN_PARTITIONING_KEY, True):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def empty(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(array(CAST(NULL AS struct<{schema}>))) LIMIT 0")


def spread(df: DataFrame, *partition_keys: str) -> DataFrame:
    """Repartition a file scan to the default parallelism if it has fewer partitions than that.

    Compressed splits expand many times over, so heavy work on only a few would bottleneck the job.
    A scan that already has enough partitions is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *partition_keys)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool so independent Spark jobs share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent actions concurrently using :func:`map_concurrently`."""
    map_concurrently(spark, lambda action: action(), actions)
