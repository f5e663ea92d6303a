"""Live tables with the state of each media."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewmill.functions.numbers import non_negative_delta
from viewmill.operators.ranking import descending, first_per_key
from viewmill.operators.readings import media_date_window
from viewmill.operators.snapshots import drop_null_media_ids
from viewmill.schemas import DATE_COLUMN, SNAPSHOT_KEY
from viewmill.sources.deltas import DeltaTable
from viewmill.streaming.base import StreamJob
from viewmill.streaming.keyed import (
    CHAINED_AGGREGATION_SETTINGS,
    batch_time,
    latest_write_history,
)

# These fields come first in each stored struct, so that structs compare by recency.
_RECENCY_COLUMNS = (DATE_COLUMN, "ingestion_timestamp", "write_id")
_RECENCY_DDL = "execution_date: string, ingestion_timestamp: string, write_id: bigint"


class LatestMediaState(StreamJob):
    """Maintains one row per media with its latest attributes and its latest stats that have a play count.

    Both are max aggregates, so each batch appends only its own maxima, which are merged on read.
    """

    _SCHEMA = f"""
        media_id bigint, first_date string,
        attributes struct<{_RECENCY_DDL}, title: string, status: string, project_id: bigint>,
        stats struct<{_RECENCY_DDL}, plays: bigint, hours_watched: double, engagement_pct: double>"""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._state = DeltaTable(spark, f"{root}/state", self._SCHEMA, self._newest)

    def prepare(self, envelopes_df: DataFrame) -> DataFrame:
        plays = F.col("stats.play_count")
        attributes = F.struct(
            *_RECENCY_COLUMNS,
            F.col("name").alias("title"),
            F.col("media_info.status").alias("status"),
            F.col("media_info.project.id").alias("project_id"),
        )
        stats = F.struct(
            *_RECENCY_COLUMNS,
            plays.alias("plays"),
            F.col("stats.hours_watched").alias("hours_watched"),
            F.col("stats.engagement").alias("engagement_pct"),
        )
        return drop_null_media_ids(envelopes_df).select(
            "media_id",
            F.col(DATE_COLUMN).alias("first_date"),
            attributes.alias("attributes"),
            F.when(plays.isNotNull(), stats).alias("stats"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._state.append(self._newest(batch_df))

    def result(self) -> DataFrame:
        attributes = F.col("attributes")
        stats = F.col("stats")
        return self._state.read().select(
            "media_id",
            "first_date",
            attributes[DATE_COLUMN].alias("last_date"),
            *(
                attributes[name].alias(name)
                for name in ("title", "status", "project_id")
            ),
            stats[DATE_COLUMN].alias("stats_date"),
            *(
                stats[name].alias(name)
                for name in ("plays", "hours_watched", "engagement_pct")
            ),
        )

    @staticmethod
    def _newest(versions_df: DataFrame) -> DataFrame:
        return versions_df.groupBy("media_id").agg(
            F.min("first_date").alias("first_date"),
            F.max("attributes").alias("attributes"),
            F.max("stats").alias("stats"),
        )


def _changed_gains(snapshots_df: DataFrame) -> DataFrame:
    """Return the rows that ``fresh`` snapshots insert, update or retract. A null ``previous_date`` marks a retraction."""
    preceding_window = media_date_window(DATE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    plays = F.col("plays")
    with_previous_df = snapshots_df.withColumns(
        {
            "previous": F.max(
                F.when(plays.isNotNull(), F.struct(DATE_COLUMN, plays))
            ).over(preceding_window),
            "last_fresh": F.max(F.when(F.col("fresh"), F.col(DATE_COLUMN))).over(
                preceding_window
            ),
        }
    )
    previous = F.col("previous")
    previous_changed = plays.isNotNull() & (
        F.col("last_fresh") >= F.coalesce(previous[DATE_COLUMN], F.lit(""))
    )
    return with_previous_df.filter(F.col("fresh") | previous_changed).select(
        *SNAPSHOT_KEY,
        plays,
        F.when(plays.isNotNull(), previous[DATE_COLUMN]).alias("previous_date"),
        non_negative_delta(previous["plays"], plays).alias("new_plays"),
    )


class PlayGains(StreamJob):
    """Tracks the gain in plays between a media's consecutive readings, corrected when late data arrives.

    Spark's state store holds the latest write per media and date, including writes with null plays, which
    retract a reading. A batch looks up only its own media and appends only the rows that change.
    """

    output_mode = "update"
    settings = CHAINED_AGGREGATION_SETTINGS
    _GAINS = """
        media_id bigint, execution_date string, plays bigint, previous_date string, new_plays bigint, revision bigint"""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._gains = DeltaTable(spark, f"{root}/gains", self._GAINS, self._latest)

    def prepare(self, envelopes_df: DataFrame) -> DataFrame:
        def is_latest_for_date(entry: Column, index: Column) -> Column:
            return ~entry[DATE_COLUMN].eqNullSafe(
                F.get("winners", index + 1)[DATE_COLUMN]
            )

        history_df = latest_write_history(
            drop_null_media_ids(envelopes_df),
            ["media_id"],
            F.col("stats.play_count").alias("plays"),
        )
        snapshots_df = history_df.select(
            "media_id", F.inline(F.filter("winners", is_latest_for_date))
        )
        return snapshots_df.select(
            *SNAPSHOT_KEY, "plays", (F.col("batch_time") == batch_time()).alias("fresh")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._gains.append(
            _changed_gains(batch_df).withColumn(
                "revision", F.lit(batch_id).cast("long")
            )
        )

    def result(self) -> DataFrame:
        return (
            self._gains.read()
            .filter(F.col("previous_date").isNotNull())
            .drop("revision")
        )

    @staticmethod
    def _latest(versions_df: DataFrame) -> DataFrame:
        return first_per_key(
            versions_df, ["media_id", DATE_COLUMN], descending("revision")
        )
