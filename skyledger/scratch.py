"""Fault-tolerant storage for intermediate results, and scoped Spark config overrides."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_COALESCE_CACHE_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_CONF_LOCK = threading.Lock()

_SMALL_BATCH_BYTES = 3 * 2**20


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if configured_dir := spark.conf.get(_CHECKPOINT_DIR_CONF, None):
        return configured_dir.rstrip("/")
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def stored(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as Parquet, so Spark plans later joins with accurate size statistics."""
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _override_conf(
    spark: SparkSession, setting: str, value: str = "true"
) -> Iterator[None]:
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as each query built and run in this block finishes.

    By default they stay on the executors' disks until the next garbage collection.
    """
    return _override_conf(spark, _SHUFFLE_CLEANUP_CONF)


def concurrent_output_writers(
    spark: SparkSession, num_partitions: int = 1
) -> AbstractContextManager[None]:
    """Let tasks in this block write up to ``num_partitions`` output partitions without sorting.

    By default a task sorts its rows in memory first. It falls back to sorting above this limit.
    """
    return _override_conf(spark, _MAX_WRITERS_CONF, str(num_partitions + 1))


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batches sent to Python to a few megabytes for queries run in this block.

    By default a batch has 10,000 rows of text, and an executor holds several copies off-heap.
    """
    return _override_conf(spark, _ARROW_BATCH_BYTES_CONF, str(_SMALL_BATCH_BYTES))


def _persist_coalesced(rows: DataFrame) -> None:
    """Persist with AQE coalescing; otherwise every small shuffle partition becomes a file."""
    with _CONF_LOCK, _override_conf(rows.sparkSession, _COALESCE_CACHE_CONF):
        rows.persist()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within this block. Lineage is preserved, so lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    _persist_coalesced(rows)
    try:
        yield rows
    finally:
        rows.unpersist()
