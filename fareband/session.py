"""Spark session setup, shared scratch storage and concurrent execution of independent Spark jobs."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from fareband.sources.files import FileStore

# Set to "true" to keep scratch data instead of deleting it on exit.
KEEP_SCRATCH_SETTING = "fareband.keepScratch"

# Concurrent jobs beyond this limit would only queue in Spark's scheduler.
_MAX_CONCURRENT_JOBS = 64

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark clean up this application's checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs a dozen JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs add no class artifacts to the session, so executors can skip that lookup during codegen.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Defaults that the cluster configuration can override.
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Spark's default, INT96, has no statistics for row group skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Master, memory, etc. come from ``spark-submit`` or ``settings``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for key, value in _DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it for checkpoints if none is set.

    On a cluster it must be configured through ``spark.checkpoint.dir``. Only local mode, which runs
    on a single machine, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fareband-")
        if not _keeps_scratch(spark):
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{shared_dir(spark).rstrip('/')}/fareband-{uuid.uuid4().hex}"


def temporary_path(spark: SparkSession) -> str:
    """Return a scratch path for data private to this application, deleted on exit by default."""
    path = scratch_path(spark)
    if not _keeps_scratch(spark):
        FileStore(spark, path).create_until_exit(path)
    return f"{path}/data"


def _keeps_scratch(spark: SparkSession) -> bool:
    return spark.conf.get(KEEP_SCRATCH_SETTING, "false") == "true"


def concurrent_jobs(spark: SparkSession) -> int:
    """Return the concurrency limit for small jobs: two per core, since planning takes as long as execution."""
    return min(2 * spark.sparkContext.defaultParallelism, _MAX_CONCURRENT_JOBS)


def map_concurrently[Item, Result](
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply a function that runs Spark jobs to the items concurrently, under the caller's job group."""
    with ThreadPoolExecutor(concurrent_jobs(spark)) as pool:
        # Wrapping once per item gives each thread its own copy of Spark's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
