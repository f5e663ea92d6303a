"""Hive-style partitioned tables with append, overwrite and upsert operations."""

import json
import re
from collections.abc import Callable, Iterable, Sized
from copy import copy
from datetime import datetime
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewmill.schemas import DATE_COLUMN
from viewmill.sources.files import StoragePath
from viewmill.sources.scratch import is_own, new_process_scoped_name, staged

BUCKET_COLUMN = "bucket"
PARQUET_COMPRESSION = "zstd"
_MAX_PARTITIONS_WITHOUT_SHUFFLE = 4
# Each task sorts the rows it writes. This many on-disk bytes still fit in its memory once decompressed.
_BYTES_PER_TASK = 32 * 2**20
# Characters that Spark escapes in partition directory names.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")

# Takes the existing rows and the incoming rows, and returns the merged rows to write.
MergeFn = Callable[[DataFrame, DataFrame], DataFrame]


def upsert_by(keys: list[str]) -> MergeFn:
    """Return a merge function in which incoming rows replace existing rows with the same key."""
    return lambda existing_df, rows: existing_df.join(
        rows, keys, "left_anti"
    ).unionByName(rows)


def hash_bucket(key: Column | str, num_buckets: int) -> Column:
    """Hash ``key`` into a bucket, for partitioning tables that have no date column."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("string")


def empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser can recognise as empty."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.sql(
        f"SELECT inline(CAST(array(NULL) AS array<struct<{struct_type.toDDL()}>>)) LIMIT 0"
    )


def partition_folder(column: str, value: str) -> str:
    """Return a partition's directory name, escaped the same way as in Spark."""
    return (
        f"{column}={_ESCAPE_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', value)}"
    )


def partition_values(rows: DataFrame, column: str = DATE_COLUMN) -> list[str]:
    """Collect the sorted distinct values of a partition column (one per calendar day or bucket)."""
    return sorted(value for (value,) in rows.select(column).distinct().collect())


def partition_writer(
    rows: DataFrame, column: str = DATE_COLUMN, values: Sized | None = None
) -> DataFrameWriter:
    """Return a partitioned writer that rebalances rows to split large partitions and avoid small files.

    Rebalancing requires a shuffle. It is skipped when the rows are known to span only a few partition
    ``values``, as in a daily run, because each task then writes only a few files anyway.
    """
    skip_shuffle = values is not None and len(values) <= _MAX_PARTITIONS_WITHOUT_SHUFFLE
    return (rows if skip_shuffle else rows.hint("rebalance", column)).write.partitionBy(
        column
    )


class PartitionedTable:
    """A table stored under ``root/<column>=<value>/`` and partitioned by a string column.

    Callers that know the partition ``values`` they are writing can pass them to avoid a shuffle.
    New files use the given ``compression``, defaulting to the session's codec for the file format.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str | StructType,
        column: str = DATE_COLUMN,
        file_format: str = "parquet",
        compression: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.column = column
        self.file_format = file_format
        self.compression = compression
        self._shuffles = True

    def folders(self) -> dict[str, str]:
        """Map each existing partition value to its directory, using a single listing of the root."""
        prefix = f"{self.column}="
        return {
            unquote(name.removeprefix(prefix)): f"{self.root}/{name}"
            for name in StoragePath(self.spark, self.root).names()
            if name.startswith(prefix)
        }

    def read(self, values: Iterable[str] | None = None, **options: str) -> DataFrame:
        """Read the given partitions, or all by default. Return an empty DataFrame if the table does not exist."""
        partition_dirs = self.folders()
        selected_values = (
            partition_dirs
            if values is None
            else sorted(partition_dirs.keys() & set(values))
        )
        if not selected_values:
            return empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).options(
            basePath=self.root, **options
        )
        df = reader.load(
            [partition_dirs[value] for value in selected_values], self.file_format
        )
        return df.select(self.schema.names)

    def append(self, rows: DataFrame, values: Sized | None = None) -> None:
        """Append rows without modifying existing files."""
        self._save(self._writer(rows, values).mode("append"))

    def replace(self, rows: DataFrame, values: Sized | None = None) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._save(
            self._writer(rows, values)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )

    def without_shuffle(self) -> Self:
        """Return a copy that writes without a shuffle, for rows already clustered by partition."""
        table = copy(self)
        table._shuffles = False
        return table

    def _save(self, writer: DataFrameWriter) -> None:
        self._compressing(writer).save(self.root, self.file_format)

    def _compressing(self, writer: DataFrameWriter) -> DataFrameWriter:
        return (
            writer.option("compression", self.compression)
            if self.compression
            else writer
        )

    def _writer(self, rows: DataFrame, values: Sized | None) -> DataFrameWriter:
        rows = rows.select(self.schema.names)
        return (
            partition_writer(rows, self.column, values)
            if self._shuffles
            else rows.write.partitionBy(self.column)
        )


def latest_shared_partition(tables: Iterable[PartitionedTable]) -> str | None:
    """Return the maximum partition value common to all tables, using only directory names."""
    return max(
        set.intersection(*(set(table.folders()) for table in tables)), default=None
    )


def write_timestamped_output(rows: DataFrame, root: str, now: datetime) -> DataFrame:
    """Write a result to a partition named after the job timestamp and read it back.

    The partition becomes visible only once complete. Earlier outputs remain available to their readers.
    """
    timestamp = f"{now:%Y%m%dT%H%M%S.%f}"
    timestamped_df = rows.withColumn("written_at", F.lit(timestamp))
    output_table = PartitionedTable(
        rows.sparkSession, root, timestamped_df.schema, "written_at"
    )
    output_table.replace(timestamped_df, [timestamp])
    return output_table.read([timestamp]).drop("written_at")


class MergedTable(PartitionedTable):
    """A partitioned table with recoverable read-modify-write updates. Supports one writer at a time.

    Spark overwrites a partition by deleting it and moving the new one into place, so a crash between
    those steps would lose data. A merge therefore stages its output under ``_merges`` and writes a
    ready marker first, which lets a later writer complete an interrupted commit.
    """

    def upsert(self, rows: DataFrame, merge_fn: MergeFn) -> None:
        """Overwrite the partitions present in ``rows`` with ``merge_fn(their existing rows, rows)``.

        ``merge_fn`` must be idempotent, because the same rows are replayed after a restart.
        """
        self.recover()
        if not self.folders():
            self.replace(merge_fn(self.read(), rows))
            return
        name = new_process_scoped_name()
        with staged(rows) as incoming_df:
            affected_partitions = partition_values(incoming_df, self.column)
            merge_fn(self.read(affected_partitions), incoming_df).write.parquet(
                (self._merges / name).location
            )
        (self._merges / f"{name}.ready").mark()
        self._swap_in(name)

    def rewrite(
        self,
        values: list[str],
        transform: Callable[[DataFrame], DataFrame],
        row_by_row: bool = False,
    ) -> None:
        """Overwrite the given partitions with ``transform(their rows)``, including any that become empty.

        Set ``row_by_row`` for a narrow transformation: each file's rows stay together, so the write needs no
        shuffle either. Partitions are then committed in batches, and a crash leaves later batches unchanged.
        """
        self.recover()
        if not values:
            return
        table, batches = (
            (self.without_shuffle(), self._batches(values))
            if row_by_row
            else (self, [values])
        )
        for batch in batches:
            name = new_process_scoped_name()
            transformed_df = transform(self.read(batch)).select(self.schema.names)
            transformed_df.write.parquet(
                (self._merges / name).location, compression=PARQUET_COMPRESSION
            )
            empty_partitions = set(batch).difference(
                partition_values(self._outcome(name), self.column)
            )
            (self._merges / name / "_emptied").write_text(
                json.dumps(sorted(empty_partitions))
            )
            (self._merges / f"{name}.ready").mark()
            table._swap_in(name)

    def append(self, rows: DataFrame, values: Sized | None = None) -> None:
        """Append rows after recovering any interrupted commit, which would otherwise overwrite them later."""
        self.recover()
        super().append(rows, values)

    def recover(self) -> None:
        """Complete any merge that was interrupted while committing."""
        entries = self._merges.names()
        for name in (
            entry.removesuffix(".ready")
            for entry in entries
            if entry.endswith(".ready")
        ):
            if f"{name}.done" not in entries:
                self._swap_in(name)

    def leftovers(self) -> list[str]:
        """List staging directories orphaned by interrupted writers. They are safe to delete after ``recover``."""
        staging_dirs = [
            f"_merges/{name}" for name in self._merges.names() if "." not in name
        ]
        names = StoragePath(self.spark, self.root).names()
        staging_dirs += [
            name for name in names if name.startswith(("_temporary", ".spark-staging"))
        ]
        return [f"{self.root}/{name}" for name in staging_dirs]

    @property
    def _merges(self) -> StoragePath:
        return StoragePath(self.spark, self.root) / "_merges"

    def _batches(self, values: list[str]) -> list[list[str]]:
        """Batch partitions to about ``_BYTES_PER_TASK`` per core. An oversized partition gets its own batch."""
        partition_dirs = self.folders()
        max_batch_bytes = self.spark.sparkContext.defaultParallelism * _BYTES_PER_TASK
        batches, batch_bytes = [], 0
        for value in sorted(values):
            partition_bytes = (
                StoragePath(self.spark, partition_dirs[value]).size()
                if value in partition_dirs
                else 0
            )
            if not batches or batch_bytes + partition_bytes > max_batch_bytes:
                batches.append([])
                batch_bytes = 0
            batches[-1].append(value)
            batch_bytes += partition_bytes
        return batches

    def _outcome(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            (self._merges / name).location
        )

    def _swap_in(self, name: str) -> None:
        """Commit staged merge output. Output staged by another process is marked done instead of deleted."""
        self.replace(self._outcome(name))
        empty_partitions_file = self._merges / name / "_emptied"
        # Dynamic partition overwrite skips partitions with no incoming rows, so clear those explicitly.
        for value in (
            json.loads(empty_partitions_file.read_text())
            if empty_partitions_file.exists()
            else []
        ):
            writer = empty_df(self.spark, self.schema).write.partitionBy(self.column)
            partition_dir = f"{self.root}/{partition_folder(self.column, value)}"
            writer.save(
                partition_dir,
                self.file_format,
                "overwrite",
                partitionOverwriteMode="static",
            )
        if is_own(name):
            (self._merges / f"{name}.ready").remove()
            (self._merges / name).remove()
        else:
            (self._merges / f"{name}.done").mark()
