"""Blocklist of erased media ids, which prevents later ingests or migrations from restoring them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.sources.files import StoragePath
from viewmill.sources.partitioned import empty_df
from viewmill.sources.scratch import materialise, staged

BLOCKLIST_DIR = "barred"
_BLOCKLIST_SCHEMA = "media_id bigint, bars bigint"


class MediaBlocklist:
    """An append-only blocklist of any size, stored under ``root``.

    An id is blocked while the sum of its ``bars`` is positive. Updates are idempotent: they append
    only the missing entries, so they are safe to retry after an interruption.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = StoragePath(spark, root)

    def _standing(self) -> DataFrame:
        if not self._folder.exists():
            return empty_df(self.spark, _BLOCKLIST_SCHEMA)
        entries_df = self.spark.read.schema(_BLOCKLIST_SCHEMA).parquet(
            self._folder.location
        )
        return (
            entries_df.groupBy("media_id")
            .agg(F.sum("bars").alias("bars"))
            .filter(F.col("bars") > 0)
        )

    def _enter(self, entries_df: DataFrame) -> None:
        with staged(
            entries_df.select("media_id", F.col("bars").cast("bigint"))
        ) as staged_df:
            if not staged_df.isEmpty():
                staged_df.write.parquet(self._folder.location, "append")

    def ids(self) -> DataFrame:
        """Return the distinct blocked ``media_id`` values."""
        return self._standing().select("media_id")

    def add(self, ids_df: DataFrame) -> None:
        """Block the given ``media_id`` values, which should be distinct."""
        self._enter(
            ids_df.join(self.ids(), "media_id", "left_anti").withColumn(
                "bars", F.lit(1)
            )
        )

    def lift(self, ids_df: DataFrame) -> None:
        """Unblock the given ``media_id`` values. Ids that are not blocked are ignored."""
        self._enter(
            self._standing()
            .join(ids_df, "media_id", "left_semi")
            .withColumn("bars", -F.col("bars"))
        )

    def marked(self, df: DataFrame) -> DataFrame:
        """Add a boolean ``barred`` column that flags rows whose ``media_id`` is blocked.

        Null ids are never blocked. The join is skipped if no blocklist exists.
        """
        if not self._folder.exists():
            return df.withColumn(BLOCKLIST_DIR, F.lit(False))
        joined_df = df.join(
            materialise(self.ids()).withColumn(BLOCKLIST_DIR, F.lit(True)),
            "media_id",
            "left",
        )
        return joined_df.select(
            *df.columns, F.col(BLOCKLIST_DIR).isNotNull().alias(BLOCKLIST_DIR)
        )

    def admitted(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``media_id`` is not blocked."""
        return self.marked(df).filter(~F.col(BLOCKLIST_DIR)).drop(BLOCKLIST_DIR)
