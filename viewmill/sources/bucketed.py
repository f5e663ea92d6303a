"""Parquet directories bucketed and sorted by ``media_id``, so they can be joined without a shuffle.

Spark supports bucketed reads and writes only through its catalog. The tables used here are external and
dropped after one statement, so the catalog retains no metadata and owns no files.
"""

from collections.abc import Iterator, Mapping, Sized
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewmill.schemas import DATE_COLUMN
from viewmill.sources.partitioned import PARQUET_COMPRESSION, MergedTable

BUCKET_KEY = "media_id"
_MAX_BUCKETS = 2**16
# Thresholds for writing without a shuffle. The first two are averages.
_MAX_FILES_PER_BUCKET = 16
_MIN_ROWS_PER_FILE = 10_000
_MAX_ROWS_PER_TASK = 4_000_000


def sql_text(value: str) -> str:
    """Quote a value as a SQL string literal, for statements that do not support bound parameters."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def bucket_count(row_count: int, rows_per_bucket: int) -> int:
    """Return the smallest power of two that keeps buckets within ``rows_per_bucket``, up to ``_MAX_BUCKETS``."""
    return min(
        1 << (max(row_count - 1, 0) // rows_per_bucket).bit_length(), _MAX_BUCKETS
    )


def is_clustered_by_date(
    df: DataFrame, counts_by_date: Mapping[str, int], num_buckets: int
) -> bool:
    """Check whether the current partitioning would produce few, well-sized files without a shuffle.

    This usually holds for stored snapshots. The check scans the date column, unless ``counts_by_date``
    already shows that there are too few rows.
    """
    min_rows_per_group = _MIN_ROWS_PER_FILE * num_buckets
    if sum(counts_by_date.values()) < min_rows_per_group * len(counts_by_date):
        return False
    group_counts_df = df.groupBy(
        F.spark_partition_id().alias("task"), DATE_COLUMN
    ).count()
    task_stats_df = group_counts_df.groupBy("task").agg(
        F.count("*").alias("dates"), F.sum("count").alias("rows")
    )
    num_groups, total_rows, max_task_rows = (
        task_stats_df.agg(F.sum("dates"), F.sum("rows"), F.max("rows"))
        .fillna(0)
        .first()
    )
    return (
        num_groups <= _MAX_FILES_PER_BUCKET * len(counts_by_date)
        and total_rows >= min_rows_per_group * num_groups
        and max_task_rows <= _MAX_ROWS_PER_TASK
    )


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"viewmill_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def read_buckets(
    spark: SparkSession, path: str, schema: StructType, num_buckets: int
) -> DataFrame:
    """Read a directory as a bucketed table. Spark ignores the bucketing unless it avoids a shuffle."""
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet"
            f" CLUSTERED BY ({BUCKET_KEY}) SORTED BY ({BUCKET_KEY}) INTO {num_buckets} BUCKETS LOCATION {sql_text(path)}"
        )
        return spark.table(table_name).select("*")


class BucketedTable(MergedTable):
    """A date-partitioned table with the same number of buckets in every partition."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str | StructType, num_buckets: int
    ):
        super().__init__(spark, root, schema, compression=PARQUET_COMPRESSION)
        self.buckets = num_buckets

    def create(self, df: DataFrame, dates: list[str]) -> dict[str, int]:
        """Write a new table and return the row count per date, observed during the write."""
        observation = Observation()
        count_exprs = [
            F.count_if(F.col(DATE_COLUMN) == date).alias(date) for date in dates
        ]
        self._save(
            self._bucketing(
                self._dealt(df).observe(
                    observation, F.count("*").alias("all"), *count_exprs
                )
            )
        )
        counts_by_date = dict(observation.get)
        if counts_by_date.pop("all") != sum(counts_by_date.values()):
            raise ValueError(
                f"some rows for {self.root} are of none of the dates {dates}"
            )
        return counts_by_date

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Rebalance by date and bucket if shuffling is enabled. Spark may split a skewed bucket across tasks."""
        if not self._shuffles:
            return df.select(self.schema.names)
        bucket = F.pmod(F.hash(BUCKET_KEY), F.lit(self.buckets)).alias("_bucket")
        return (
            df.select(*self.schema.names, bucket)
            .hint("rebalance", DATE_COLUMN, "_bucket")
            .drop("_bucket")
        )

    def _bucketing(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.write.partitionBy(DATE_COLUMN)
            .bucketBy(self.buckets, BUCKET_KEY)
            .sortBy(BUCKET_KEY)
        )

    def _writer(self, df: DataFrame, values: Sized | None) -> DataFrameWriter:
        return self._bucketing(self._dealt(df))

    def _save(self, writer: DataFrameWriter) -> None:
        with _temporary_table(self.spark) as table_name:
            self._compressing(writer).saveAsTable(
                table_name, self.file_format, path=self.root
            )
