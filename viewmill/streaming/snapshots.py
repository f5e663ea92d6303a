"""Streaming reports per execution date.

A rerun replaces a media item's envelope, so it can lower a total or drop the item from the top N.
Spark's state store keeps the latest write per date and media item, and each micro-batch emits only
its changes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.numbers import total, zero_if_null
from viewmill.operators.envelopes import last_write
from viewmill.operators.ranking import ascending, descending, top_per_group
from viewmill.operators.snapshots import drop_null_media_ids
from viewmill.schemas import DATE_COLUMN, SNAPSHOT_KEY
from viewmill.sources.deltas import DeltaTable
from viewmill.sources.partitioned import MergedTable, upsert_by, partition_values
from viewmill.sources.scratch import staged
from viewmill.streaming.base import StreamJob
from viewmill.streaming.keyed import (
    BATCH_ID_COLUMN,
    CHAINED_AGGREGATION_SETTINGS,
    additive_merge,
    latest_write_history,
)

_DIGITS_PER_MAGNITUDE = 8


def _unit(magnitude: Column) -> Column:
    return F.pow(F.lit(10.0), _DIGITS_PER_MAGNITUDE * magnitude)


def _contribution(write: Column, sign: int) -> Column:
    """Return a write's signed contribution to its date's totals, or null if the write is null.

    Retracting a double from a sum leaves rounding error. Engagement is therefore summed as decimals,
    separately for each ``magnitude``, so that 38 digits of precision cover values of any size.
    """
    engagement = write["engagement"]
    magnitude = F.floor(
        F.log10(F.greatest(F.abs(engagement), F.lit(1e-290))) / _DIGITS_PER_MAGNITUDE
    )
    metrics = {
        "total_videos": F.lit(1),
        "total_plays": write["play_count"],
        "total_visitors": write["visitors"],
        "rated": engagement.isNotNull(),
        "without_plays": write["play_count"].isNull(),
    }
    signed_counts = (
        (sign * metric.cast("bigint")).alias(name) for name, metric in metrics.items()
    )
    scaled_engagement = (sign * engagement / _unit(magnitude)).try_cast(
        "decimal(38, 18)"
    )
    return F.when(
        write.isNotNull(),
        F.struct(
            magnitude.alias("magnitude"),
            *signed_counts,
            scaled_engagement.alias("engagement"),
        ),
    )


class DailyMetrics(StreamJob):
    """Maintain summary metrics per date as running totals updated by each micro-batch."""

    output_mode = "update"
    settings = CHAINED_AGGREGATION_SETTINGS
    _COUNTS = (
        "total_videos",
        "total_plays",
        "total_visitors",
        "rated",
        "without_plays",
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        bigint_ddl = ", ".join(
            f"{name} bigint" for name in ("magnitude", *self._COUNTS, BATCH_ID_COLUMN)
        )
        self._totals = MergedTable(
            spark,
            f"{root}/totals",
            f"{DATE_COLUMN} string, engagement decimal(38, 18), {bigint_ddl}",
        )

    def prepare(self, envelopes: DataFrame) -> DataFrame:
        stat_cols = (
            F.col("stats")[name].alias(name)
            for name in ("play_count", "visitors", "engagement")
        )
        current_write, previous_write = (
            F.try_element_at("winners", F.lit(index)) for index in (-1, -2)
        )
        deltas = F.array_compact(
            F.array(_contribution(current_write, 1), _contribution(previous_write, -1))
        )
        return latest_write_history(envelopes, SNAPSHOT_KEY, *stat_cols).select(
            DATE_COLUMN, F.inline(deltas)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        keys = [DATE_COLUMN, "magnitude"]
        agg_exprs = [F.sum(name).alias(name) for name in (*self._COUNTS, "engagement")]
        deltas = (
            batch.groupBy(keys)
            .agg(*agg_exprs)
            .withColumn(BATCH_ID_COLUMN, F.lit(batch_id).cast("long"))
        )
        self._totals.upsert(deltas, additive_merge(keys, agg_exprs))

    def result(self) -> DataFrame:
        total_engagement = F.sum(
            F.col("engagement").cast("double") * _unit(F.col("magnitude"))
        )
        return (
            self._totals.read()
            .groupBy(DATE_COLUMN)
            .agg(
                *(
                    total(name).alias(name)
                    for name in ("total_videos", "total_plays", "total_visitors")
                ),
                zero_if_null(F.try_divide(total_engagement, F.sum("rated"))).alias(
                    "avg_engagement"
                ),
                total("without_plays").alias("without_plays"),
            )
        )


class TopVideos(StreamJob):
    """Maintain the top N media items by play count for each date.

    Each micro-batch is ranked against only the stored top N. A previously evicted item can re-enter
    without a new write only if the batch lowers a top-N item's play count, so only then are the
    latest writes for all of that date's media read.
    """

    output_mode = "update"
    size = 20
    _SHOWN = (DATE_COLUMN, "media_id", "title", "project_name", "plays")
    _LEADERS = "execution_date string, position int, media_id bigint, title string, project_name string, plays bigint"
    _WINNERS = """
        execution_date string, media_id bigint, ingestion_timestamp string, write_id bigint, title string,
        project_name string, plays bigint"""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._winners = DeltaTable(spark, f"{root}/winners", self._WINNERS, last_write)
        self._leaders = MergedTable(spark, f"{root}/report", self._LEADERS)

    def prepare(self, envelopes: DataFrame) -> DataFrame:
        write = F.struct(
            "ingestion_timestamp",
            "write_id",
            F.col("name").alias("title"),
            F.col("media_info.project.name").alias("project_name"),
            F.col("stats.play_count").alias("plays"),
        )
        latest_writes = (
            drop_null_media_ids(envelopes)
            .groupBy(DATE_COLUMN, "media_id")
            .agg(F.max(write).alias("write"))
        )
        return latest_writes.select(DATE_COLUMN, "media_id", "write.*")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._leaders.recover()
        with staged(batch) as latest_writes:
            self._winners.append(latest_writes)
            stored_top_n = self._leaders.read(partition_values(latest_writes)).select(
                *self._SHOWN
            )
            updates = latest_writes.select(*self._SHOWN)
            joined = stored_top_n.join(
                updates.select(DATE_COLUMN, "media_id", F.col("plays").alias("now")),
                [DATE_COLUMN, "media_id"],
            )
            dates_to_recompute = partition_values(
                joined.filter(F.struct(F.col("now").alias("plays")) < F.struct("plays"))
            )
            candidates = upsert_by([DATE_COLUMN, "media_id"])(stored_top_n, updates)
            if dates_to_recompute:
                needs_recompute = F.col(DATE_COLUMN).isin(dates_to_recompute)
                candidates = candidates.filter(~needs_recompute).union(
                    self._winners.read(needs_recompute).select(*self._SHOWN)
                )
            ranked = top_per_group(
                candidates,
                [DATE_COLUMN],
                [*descending("plays"), *ascending("media_id")],
                self.size,
            )
            self._leaders.upsert(ranked, lambda _, incoming: incoming)

    def result(self) -> DataFrame:
        return self._leaders.read()
