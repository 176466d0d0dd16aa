"""Helpers for datasets on any Hadoop-compatible file system."""

import secrets

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import expr

# Subfolder holding the changes applied to a dataset since it was written.
CHANGES_FOLDER = "_changes"
# Matches the contents of an unpartitioned dataset's folder, whether or not its write completed.
_DATASET_FILES_GLOB = f"{{part-*.parquet,_SUCCESS,_temporary,.*.crc,{CHANGES_FOLDER}}}"


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its file system scheme."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, folder = hadoop_path(spark, path)
    file_system.mkdirs(folder)


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether anything in `folder` matches the glob `pattern`."""
    file_system, jvm_path = hadoop_path(spark, folder)
    return bool(file_system.globStatus(jvm_path.suffix(f"/{pattern}")))


def file_sizes(spark: SparkSession, folder: str, pattern: str) -> list[int]:
    """Return the size in bytes of each file in `folder` that matches the glob `pattern`."""
    file_system, jvm_path = hadoop_path(spark, folder)
    return [
        file.getLen()
        for file in file_system.globStatus(jvm_path.suffix(f"/{pattern}")) or []
    ]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def move(spark: SparkSession, path: str, target_path: str) -> None:
    """Rename a folder to `target_path`, which must not already exist."""
    (file_system, source), (_, target) = hadoop_path(spark, path), hadoop_path(
        spark, target_path
    )
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"Could not move {path} to {target_path}")


def find_uncommitted_partitions(
    spark: SparkSession, path: str, column: str
) -> dict[str, str]:
    """Find partitions whose overwrite was interrupted between the delete and the rename.

    The complete new partition is then still in Spark's staging folder. Returns a mapping from
    target path to staged path, using the most recent staged copy if there are several.
    """
    file_system, dataset = hadoop_path(spark, path)
    success_markers = (
        file_system.globStatus(dataset.suffix("/.spark-staging-*/_SUCCESS")) or []
    )
    staged = {
        f"{path}/{folder.getPath().getName()}": folder.getPath().toString()
        for marker in sorted(
            success_markers, key=lambda status: status.getModificationTime()
        )
        for folder in file_system.globStatus(
            marker.getPath().getParent().suffix(f"/{column}=*")
        )
    }
    return {
        target: folder for target, folder in staged.items() if not exists(spark, target)
    }


def recover_interrupted_overwrite(spark: SparkSession, path: str, column: str) -> None:
    """Move the partitions found by `find_uncommitted_partitions` to their target paths."""
    for target, folder in find_uncommitted_partitions(spark, path, column).items():
        move(spark, folder, target)


def observe_aggregates(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Return `df` with an `Observation` that collects the SQL `aggregates` on the next write."""
    observation = Observation()
    columns = (expr(f"{sql} AS `{name}`") for name, sql in aggregates.items())
    return df.observe(observation, *columns), observation


def append_writer(df: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer for `df` that uses its own staging folder.

    By default all appends share a staging folder, so a job would also commit any files left there
    by an earlier job that was killed.
    """
    attempt_id = secrets.randbits(31)
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def write_dataset(df: DataFrame, path: str) -> int:
    """Replace the Snappy-compressed Parquet dataset at `path` and return the row count.

    The data is written to `<path>.standby`, and the two folders are swapped only after the write
    succeeds. The previous version stays in the standby folder as a fallback until the next write.
    """
    observed_df, observation = observe_aggregates(df, count="count(*)")
    _replace(observed_df, path)
    return observation.get["count"]


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Replace a dataset as `write_dataset` does, then read it back."""
    _replace(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def resolve_dataset_path(spark: SparkSession, path: str) -> str:
    """Return the dataset's current path, even if a `write_dataset` swap is running or crashed."""
    outgoing = f"{path.rstrip('/')}.outgoing"
    return outgoing if not exists(spark, path) and exists(spark, outgoing) else path


def overwrite(df: DataFrame, path: str) -> None:
    """Overwrite a Parquet dataset in place. Only safe if it has no concurrent readers."""
    _require_dataset(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path, compression="snappy")


def _replace(df: DataFrame, path: str) -> None:
    spark, path = df.sparkSession, path.rstrip("/")
    standby = f"{path}.standby"
    outgoing = f"{path}.outgoing"
    if exists(spark, outgoing):
        move(spark, outgoing, standby if exists(spark, path) else path)
    _require_dataset(spark, path)
    overwrite(df, standby)
    if exists(spark, path):
        move(spark, path, outgoing)
        move(spark, standby, path)
        move(spark, outgoing, standby)
    else:
        move(spark, standby, path)


def _require_dataset(spark: SparkSession, path: str) -> None:
    """Raise if `path` contains non-dataset files, since Spark's overwrite would delete them."""
    file_system, folder = hadoop_path(spark, path)
    if file_system.exists(folder):
        dataset_files = (
            file_system.globStatus(folder.suffix(f"/{_DATASET_FILES_GLOB}")) or []
        )
        if len(dataset_files) < len(file_system.listStatus(folder)):
            raise FileExistsError(f"{path} holds more than an earlier Parquet dataset")
