"""Helpers for shared scratch storage, checkpointing and concurrent Spark actions.

Intermediate data is stored under ``spark.checkpoint.dir``, so it survives executor loss.
"""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gaugeworks.files import Location

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="gaugeworks-")
        _remove_at_exit(Location(spark, folder))
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return Location(spark, folder)


def new_unique_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique, unused path under the shared folder."""
    return get_shared_folder(spark) / f"{prefix}-{uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create an empty folder under the shared folder, deleted when the application exits."""
    folder = new_unique_folder(spark, "scratch")
    folder.file_system.mkdirs(folder.hadoop_path)
    _remove_at_exit(folder)
    return folder


def _remove_at_exit(folder: Location) -> None:
    folder.file_system.deleteOnExit(folder.hadoop_path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate their lineage.

    The plan's size estimate is preserved. An iterative self-join would square that estimate in
    every iteration until planning stalls, so use :func:`materialize` for those instead.
    """
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table, deleted when the application exits, and read it back.

    Unlike a checkpoint, the result has accurate size statistics and supports column pruning.
    """
    folder = new_unique_folder(rows.sparkSession, "scratch")
    materialized_df = _write_and_reload(rows, folder)
    _remove_at_exit(folder)
    return materialized_df


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the scratch table when the block exits.

    The result is bound to ``spark``. This restores adaptive query execution for a micro-batch,
    since a streaming query may have disabled it in its own session.
    """
    folder = new_unique_folder(spark, "scratch")
    try:
        yield _write_and_reload(rows, folder)
    finally:
        folder.file_system.delete(folder.hadoop_path, True)


def _write_and_reload(rows: DataFrame, folder: Location) -> DataFrame:
    rows.write.option("parquet.compression.codec.zstd.level", 1).parquet(
        folder.path, compression="zstd"
    )
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, let Spark delete each action's shuffle files as soon as it finishes.

    A job that materializes its steps in the shared folder then needs only enough local disk for
    its largest step, rather than for all steps combined.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def with_max_file_writers(spark: SparkSession, max_writers: int = 128) -> SparkSession:
    """Clone ``spark`` so that a task can write to ``max_writers`` partitions without sorting.

    A separate session is used so that concurrent jobs keep their own settings.
    """
    session = spark.newSession()
    for name, value in (
        spark.conf.getAll | {_MAX_FILE_WRITERS_CONF: str(max_writers)}
    ).items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def get_max_file_writers(spark: SparkSession) -> int:
    """Return how many partitions a task in this session can write to without sorting."""
    return int(spark.conf.get(_MAX_FILE_WRITERS_CONF))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently. All finish before the first failure is raised."""
    with alongside(spark, *actions) as wait_for_results:
        return wait_for_results()


@contextmanager
def alongside(
    spark: SparkSession, *actions: Callable[[], object]
) -> Iterator[Callable[[], list]]:
    """Run actions in background threads, yielding a function that waits for their results.

    All actions finish before the block exits, and a failure is raised even if it never waited.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]

        def wait_for_results() -> list:
            return [future.result() for future in futures]

        yield wait_for_results
    wait_for_results()
