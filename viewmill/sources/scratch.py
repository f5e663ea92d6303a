"""Store intermediate results in the cluster's shared directory so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from viewmill.sources.files import StoragePath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Unique directory name that isolates this process's scratch paths from those of other processes.
_OWN_NAME = f"viewmill-{uuid4().hex}"
_owned_scratch_folders: set[str] = set()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local mode falls back to a temp directory."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="viewmill-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    scratch_dir = f"{shared_folder(spark)}/{_OWN_NAME}"
    _owned_scratch_folders.add(scratch_dir)
    return f"{scratch_dir}/{prefix}-{uuid4().hex}"


def new_process_scoped_name() -> str:
    """Return a unique name that marks a file or directory outside scratch storage as owned by this process."""
    return f"{_OWN_NAME}-{uuid4().hex}"


def is_own(name: str) -> bool:
    return _OWN_NAME in name


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch files. DataFrames backed by them become unusable."""
    while _owned_scratch_folders:
        StoragePath(spark, _owned_scratch_folders.pop()).remove()


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to scratch storage and return a scan of the written files.

    This truncates the lineage and gives Spark accurate size statistics, so a downstream join can
    broadcast the result if it is small or split its skewed partitions otherwise.
    """
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, "rows"))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialise a large input shared by several writes, deleting its files when the context exits."""
    staging_path = new_scratch_path(rows.sparkSession, "staged")
    try:
        yield _write_and_read_back(rows, staging_path)
    finally:
        StoragePath(rows.sparkSession, staging_path).remove()
