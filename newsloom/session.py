"""Spark session setup and utilities for the scratch directory shared by executors."""

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from newsloom import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Shuffle files are only removed after garbage collection, and every training iteration creates more.
    "spark.cleaner.periodicGC.interval": "5min",
    # Training runs hundreds of short Python stages; both settings reduce per-stage overhead.
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_contexts_with_package = weakref.WeakSet()
# Per session: the number of threads using shuffle cleanup, and the original config value to restore.
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library. Any other session produces the same results."""
    builder = SparkSession.builder.appName("newsloom").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    ship_package(spark)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, where all executors use the same disk.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="newsloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/newsloom-{label}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup. The config is session-wide, so only the last thread to exit restores it."""
    with _shuffle_cleanup_lock:
        n_threads, original_value = _shuffle_cleanup_state.get(
            spark, (0, spark.conf.get(_SHUFFLE_CLEANUP_SETTING))
        )
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        _shuffle_cleanup_state[spark] = n_threads + 1, original_value
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            n_threads, original_value = _shuffle_cleanup_state.pop(spark)
            if n_threads > 1:
                _shuffle_cleanup_state[spark] = n_threads - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)


def run_with_shuffle_cleanup(spark: SparkSession, write_fn: Callable[[], object]):
    """Run a write and have Spark remove its shuffle files on completion, without waiting for garbage collection."""
    with _shuffle_cleanup_enabled(spark):
        return write_fn()


def stage_as_parquet(frame: DataFrame, label: str) -> DataFrame:
    """Materialize ``frame`` as compressed Parquet and read it back.

    Use instead of :func:`checkpoint` for wide rows when downstream steps benefit from column pruning.
    Upstream shuffle files are no longer needed after the write, so Spark is told to remove them.
    """
    spark = frame.sparkSession
    staging_dir = make_scratch_path(spark, label)
    with _shuffle_cleanup_enabled(spark):
        frame.write.parquet(staging_dir, compression="zstd")
    return spark.read.schema(frame.schema).parquet(files.escape_glob(staging_dir))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block to avoid recomputing it across actions."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors, unless it was already loaded from an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = f"{make_scratch_path(spark, 'package')}.zip"
    files.create(spark, zip_path, buffer.getvalue())
    sc.addPyFile(files.glob(spark, files.escape_glob(zip_path))[0])
    _contexts_with_package.add(sc)


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count for a wide stage. The core count alone is too low while executors are starting."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers=min(len(actions), 8)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
