"""Persisted table of each media item's current attributes."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.times import utc_now
from viewmill.operators.ranking import descending, first_per_key
from viewmill.operators.snapshots import drop_null_media_ids, get_latest_attributes
from viewmill.plans.curate.tables import dim_media
from viewmill.schemas import DATE_COLUMN
from viewmill.sources.deltas import DeltaTable

_ATTRIBUTES = ["title", "status", "archived", "project_id"]
# The date and merge timestamp come first in the struct, so max(version) selects the latest version.
_SCHEMA = """
    media_id bigint, first_merged_at timestamp,
    version struct<execution_date: string, merged_at: timestamp, title: string, status: string, archived: boolean,
                   project_id: bigint>"""
_UNIX_EPOCH = datetime.fromtimestamp(0, UTC)


def _to_versioned_rows(dim: DataFrame, now: datetime) -> DataFrame:
    version = F.struct(DATE_COLUMN, F.lit(now).alias("merged_at"), *_ATTRIBUTES)
    return dim.select(
        "media_id", F.lit(now).alias("first_merged_at"), version.alias("version")
    )


def _newest(versions: DataFrame) -> DataFrame:
    first_merged_at = F.min("first_merged_at").alias("first_merged_at")
    return versions.groupBy("media_id").agg(
        first_merged_at, F.max("version").alias("version")
    )


class CurrentMedia:
    """One row per media item. Rows are upserted, never deleted, and each merge writes only its incoming rows."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = DeltaTable(spark, root, _SCHEMA, _newest)

    def seed(self, dim: DataFrame) -> None:
        """Initialise the table with the latest dimension row for each media item."""
        self._table.append(_to_versioned_rows(get_latest_attributes(dim), _UNIX_EPOCH))

    def merge(self, envelopes: DataFrame, now: datetime | None = None) -> DataFrame:
        """Upsert the latest envelope per media item and return the table with this merge's action for each row.

        An envelope dated before the stored row is treated as a backfill and ignored.
        """
        now = now or utc_now()
        latest_first = descending(DATE_COLUMN, "ingestion_timestamp", "write_id")
        latest_df = dim_media(
            first_per_key(drop_null_media_ids(envelopes), ["media_id"], latest_first),
            now,
        )
        self._table.append(_to_versioned_rows(latest_df, now))
        action = (
            F.when(F.col("first_merged_at") == F.lit(now), "inserted")
            .when(F.col("version.merged_at") == F.lit(now), "updated")
            .otherwise("kept")
        )
        current_columns = (
            F.col("version")[name].alias(name) for name in (DATE_COLUMN, *_ATTRIBUTES)
        )
        return self._table.read().select(
            "media_id", *current_columns, action.alias("action")
        )
