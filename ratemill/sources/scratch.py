"""Working folders on the shared storage that `spark.checkpoint.dir` names.

An application keeps all of them in one run folder of its own, which is deleted when its JVM exits.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from ratemill.session import is_local
from ratemill.sources.files import hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[tuple[str, str], str] = {}
_run_folders_lock = threading.Lock()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path that all executors can access."""
    return f"{_get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a new scratch folder that outlives the job, and read it back."""
    return _write_and_read_back(
        df, new_scratch_path(df.sparkSession, prefix), df.sparkSession
    )


def delete_scratch_folders(spark: SparkSession) -> None:
    """Delete the application's scratch folders now, invalidating DataFrames that read from them."""
    app_id = spark.sparkContext.applicationId
    with _run_folders_lock:
        for key in [key for key in _run_folders if key[0] == app_id]:
            file_system, folder = hadoop_path(spark, _run_folders.pop(key))
            file_system.delete(folder, True)


class Scratch:
    """A context manager that stores a job's intermediate tables and deletes them on exit.

    A materialized table is computed once, survives executor loss, no longer depends on source files
    that the job later overwrites, and gives the query planner accurate size statistics.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        file_system, folder = hadoop_path(self._spark, self._folder)
        file_system.delete(folder, True)

    def hold(self, df: DataFrame) -> DataFrame:
        """Eagerly materialize `df` to shared storage and read it back."""
        return _write_and_read_back(
            df, f"{self._folder}/{uuid.uuid4().hex}", self._spark
        )


def _write_and_read_back(
    df: DataFrame, path: str, read_session: SparkSession
) -> DataFrame:
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return read_session.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup of shuffle files.

    They are not needed once a table is written, but would otherwise remain until a GC.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


def _get_run_folder(spark: SparkSession) -> str:
    key = spark.sparkContext.applicationId, _shared_root(spark).rstrip("/")
    with _run_folders_lock:
        if key not in _run_folders:
            path = f"{key[1]}/ratemill-{uuid.uuid4().hex}"
            file_system, folder = hadoop_path(spark, path)
            file_system.mkdirs(folder)
            file_system.deleteOnExit(folder)
            _run_folders[key] = path
        return _run_folders[key]


def _shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder.

    Falls back to a temporary folder only in local mode, where all tasks share one machine.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return _create_local_temp_folder()


@cache
def _create_local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='ratemill-')}"
