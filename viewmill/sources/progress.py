"""Checkpoint API responses so that a pull can resume after a process restart."""

from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import DataFrameWriter, SparkSession

from viewmill.schemas import DATE_COLUMN
from viewmill.sources.files import StoragePath
from viewmill.sources.host_api import HostApi
from viewmill.sources.scratch import is_own, new_scratch_path, new_process_scoped_name

_STORED, _FINISHED = ".stored", "_FINISHED"


class Progress:
    """Write-once checkpoints for named steps. A partially written step has no completion marker and is rerun."""

    def __init__(self, checkpoint_dir: StoragePath):
        self._folder = checkpoint_dir
        completed_attempts = (
            name.removesuffix(_STORED)
            for name in checkpoint_dir.names()
            if name.endswith(_STORED)
        )
        self._steps = {name.partition("+")[0]: name for name in completed_attempts}

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Progress":
        """Create a scratch checkpoint that survives executor loss but cannot be resumed by another process."""
        return cls(StoragePath(spark, new_scratch_path(spark, "pull")))

    @classmethod
    def resume(
        cls, spark: SparkSession, root: str, date: str, api: HostApi
    ) -> "Progress":
        """Resume an unfinished pull with the same date, host and page size, or start a new one."""
        source_hash = sha256(f"{api.base_url} {api.page_size}".encode()).hexdigest()[
            :16
        ]
        pulls_dir = StoragePath(spark, f"{root}/{DATE_COLUMN}={date}/{source_hash}")
        unfinished_pulls = (
            name
            for name in pulls_dir.names()
            if not (pulls_dir / name / _FINISHED).exists()
        )
        return cls(pulls_dir / next(unfinished_pulls, new_process_scoped_name()))

    def step(self, name: str, writer_factory: Callable[[], DataFrameWriter]) -> str:
        """Return a step's output directory, calling ``writer_factory`` only if the step has no checkpoint yet."""
        if name not in self._steps:
            attempt = f"{name}+{new_process_scoped_name()}"
            writer_factory().parquet((self._folder / attempt).location)
            (self._folder / f"{attempt}{_STORED}").mark()
            self._steps[name] = attempt
        return (self._folder / self._steps[name]).location

    def finish(self) -> None:
        """Mark the pull finished so the date's next pull starts over. Delete only this process's checkpoints."""
        (self._folder / _FINISHED).mark()
        for name in filter(is_own, self._folder.names()):
            (self._folder / name).remove()
