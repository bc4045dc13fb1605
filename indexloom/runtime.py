"""Spark session setup and helpers for checkpointing, caching and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
# Runs an action, immediately or asynchronously, and discards its result.
Defer = Callable[[Callable[[], object]], None]

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Window functions cost far more per byte than a shuffle, so small partitions justify a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_COALESCE_CACHES = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_settings_lock = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("indexloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session falls back to a temporary folder; on a cluster its files would be spread
    over the machines and lost with them.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="indexloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet instead of a checkpoint, for use in iterative joins.

    A checkpoint inherits its plan's size estimate, which every join multiplies. After several
    iterations, the estimate would reach millions of digits and slow down query planning.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, "pass")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block and unpersist on exit."""
    # Without coalescing, the cache keeps empty shuffle partitions, which slow down every action.
    with default_setting(rows.sparkSession, _COALESCE_CACHES, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Set a Spark config value for the duration of the block, unless it is already set."""
    with _settings_lock:
        if spark.conf.get(name, None) is not None:
            yield
            return
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.unset(name)


def get_parallelism(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster.

    Intended for stages whose input size does not reflect their cost.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_now(action: Callable[[], object]) -> None:
    """Run ``action`` immediately. This is the synchronous implementation of ``Defer``."""
    action()


@contextmanager
def in_background(spark: SparkSession) -> Iterator[Defer]:
    """Yield a function that queues actions to run sequentially on a background thread.

    Waits for all queued actions on exit. If one fails, the rest are skipped and its exception is
    re-raised.
    """
    futures = []

    def defer(action: Callable[[], object]) -> None:
        predecessors = futures[-1:]

        def run_after_previous() -> None:
            for predecessor in predecessors:
                predecessor.result()
            action()

        futures.append(
            pool.submit(inheritable_thread_target(spark)(run_after_previous))
        )

    with ThreadPoolExecutor(max_workers=1) as pool:
        yield defer
    for future in futures:
        future.result()
