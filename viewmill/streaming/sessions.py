"""Sessionize writes to the raw zone per project.

Writes can be heavily skewed towards one project, so a project's individual writes are never sorted.
They are bucketed into time slots the length of the session gap, so a slot never spans two sessions,
and only the slot aggregates are sorted. A media item counts as new to a session if its previous
slot precedes the session's first slot.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewmill.functions.numbers import total
from viewmill.functions.times import format_iso_timestamp, parse_utc
from viewmill.operators.ranking import descending, first_per_key
from viewmill.sources.deltas import DeltaTable
from viewmill.sources.partitioned import MergedTable
from viewmill.sources.scratch import staged
from viewmill.streaming.base import StreamJob
from viewmill.streaming.keyed import BATCH_ID_COLUMN, additive_merge, batch_time

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_DAY = 24 * 60 * _MICROS_PER_MINUTE
_METRIC_AGGREGATIONS = {
    "first_at": "min",
    "last_at": "max",
    "writes": "sum",
    "without_plays": "sum",
}
_METRICS_DDL = ", ".join(f"{name} bigint" for name in _METRIC_AGGREGATIONS)
_SLOT_KEY = ["project_id", "slot", "previous_slot"]
_SLOT_DDL = f"project_id bigint, slot bigint, previous_slot bigint, {_METRICS_DDL}, media bigint"


def _metric_agg_exprs() -> list[Column]:
    return [
        F.call_function(agg_func, F.col(name)).alias(name)
        for name, agg_func in _METRIC_AGGREGATIONS.items()
    ]


def _links(visits: Column) -> Column:
    """Pair each distinct slot in the sorted ``visits`` array with the previous one."""
    slots = F.array_distinct(visits["slot"])
    previous_slots = F.slice(
        F.array_prepend(slots, F.lit(None).cast("long")), 1, F.size(slots)
    )
    return F.arrays_zip(slots, previous_slots).cast(
        "array<struct<slot: bigint, previous_slot: bigint>>"
    )


def _slot_deltas(aggregates: DataFrame) -> DataFrame:
    """Compute a micro-batch's deltas to the per-project slot aggregates.

    A late-arriving slot also becomes the ``previous_slot`` of that media item's next slot.
    """

    def with_media_delta(links: Column, delta: int) -> Column:
        return F.transform(
            links, lambda link: link.withField("media", F.lit(delta).cast("long"))
        )

    visits = F.col("visits")
    has_media_id = F.col("media_id").isNotNull()
    prior_visits = F.filter(visits, lambda visit: visit["batch_time"] != F.col("now"))
    with_links = aggregates.withColumn("now", batch_time()).withColumns(
        {"before": _links(prior_visits), "after": _links(visits)}
    )
    link_deltas = F.concat(
        with_media_delta(F.array_except("after", "before"), 1),
        with_media_delta(F.array_except("before", "after"), -1),
    )
    metric_cols = (
        F.when(~has_media_id, F.col(name)).alias(name) for name in _METRIC_AGGREGATIONS
    )
    deltas = F.when(has_media_id, link_deltas).otherwise(
        with_media_delta(F.col("after"), 0)
    )
    return with_links.select("project_id", *metric_cols, F.inline(deltas))


def sessionise(slots: DataFrame, gap_micros: int) -> DataFrame:
    """Group each project's slot aggregates into sessions, splitting on inactivity longer than ``gap_micros``."""
    slot = F.col("slot")
    first_slot = F.col("first_slot")
    project_window = Window.partitionBy("project_id").orderBy(slot)
    slot_start = F.min("first_at").over(project_window.rangeBetween(0, 0))
    previous_end = F.max("last_at").over(
        project_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    continues_session = F.coalesce(
        slot_start - previous_end <= gap_micros, F.lit(False)
    )
    new_media_count = F.when(F.col("previous_slot") >= first_slot, 0).otherwise(
        F.col("media")
    )
    return (
        slots.withColumn("opens", ~continues_session)
        .withColumn(
            "first_slot", F.max(F.when(F.col("opens"), slot)).over(project_window)
        )
        .groupBy("project_id", "first_slot")
        .agg(*_metric_agg_exprs(), total(new_media_count).alias("media"))
        .drop("first_slot")
    )


class LandingSessions(StreamJob):
    """Maintain each project's sessions. A late-arriving write may extend a session or merge two.

    Spark's state store deduplicates writes and tracks each media item's slots, so a micro-batch
    reduces to deltas to the slot aggregates. Sessions within the session gap of the batch are then
    recomputed from those aggregates, without rereading earlier writes. Writes without a valid
    timestamp are excluded.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str, gap_minutes: int = 30):
        super().__init__(spark, root)
        self._gap = gap_minutes * _MICROS_PER_MINUTE
        self._slots = MergedTable(
            spark,
            f"{root}/slots",
            f"{_SLOT_DDL}, {BATCH_ID_COLUMN} bigint, day string",
            "day",
        )
        self._sessions = DeltaTable(
            spark,
            f"{root}/sessions",
            f"project_id bigint, {_METRICS_DDL}, media bigint, {BATCH_ID_COLUMN} bigint",
            self._latest,
        )

    def prepare(self, envelopes: DataFrame) -> DataFrame:
        ingestion_micros = F.unix_micros(parse_utc(F.col("ingestion_timestamp")))
        writes = envelopes.filter(ingestion_micros.isNotNull()).select(
            "write_id",
            F.col("media_info.project.id").alias("project_id"),
            "media_id",
            ingestion_micros.alias("first_at"),
            ingestion_micros.alias("last_at"),
            F.lit(1).cast("long").alias("writes"),
            F.col("stats.play_count").isNull().cast("long").alias("without_plays"),
        )
        visit = F.struct(
            F.call_function("div", F.col("first_at"), F.lit(self._gap)).alias("slot"),
            batch_time(),
        )
        # Aggregate each write twice: by media_id to track slot history, and under a null media_id for this batch's metrics.
        exploded_writes = (
            writes.dropDuplicates(["write_id"])
            .withColumn("visit", visit)
            .withColumn(
                "media_id",
                F.explode(F.array_distinct(F.array("media_id", F.lit(None)))),
            )
        )
        batch_slot_key = F.when(F.col("media_id").isNull(), F.col("visit")).alias(
            "of_batch"
        )
        visits = F.sort_array(F.collect_set("visit")).alias("visits")
        return _slot_deltas(
            exploded_writes.groupBy("project_id", "media_id", batch_slot_key).agg(
                *_metric_agg_exprs(), visits
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        agg_exprs = [*_metric_agg_exprs(), F.sum("media").alias("media")]
        batch_id_col = F.lit(batch_id).cast("long")
        day = F.call_function(
            "div", F.col("slot") * self._gap, F.lit(_MICROS_PER_DAY)
        ).cast("string")
        with staged(
            batch.groupBy(_SLOT_KEY)
            .agg(*agg_exprs)
            .withColumns({BATCH_ID_COLUMN: batch_id_col, "day": day})
        ) as deltas:
            batch_start, batch_end = deltas.agg(
                F.min("first_at"), F.max("last_at")
            ).first()
            if batch_start is None:
                return
            self._slots.upsert(deltas, additive_merge([*_SLOT_KEY, "day"], agg_exprs))
            batch_projects = deltas.select(
                F.struct("project_id").alias("project")
            ).distinct()

            def filter_to_batch_projects(df: DataFrame) -> DataFrame:
                return df.join(
                    batch_projects,
                    F.struct("project_id") == F.col("project"),
                    "left_semi",
                )

            is_within_gap = (F.col("last_at") >= batch_start - self._gap) & (
                F.col("first_at") <= batch_end + self._gap
            )
            with staged(
                filter_to_batch_projects(
                    self._sessions.read(is_within_gap).filter(F.col("writes") > 0)
                )
            ) as existing_sessions:
                time_bounds = F.least(
                    F.min("first_at"), F.lit(batch_start)
                ), F.greatest(F.max("last_at"), F.lit(batch_end))
                min_slot, max_slot = (
                    micros // self._gap
                    for micros in existing_sessions.agg(*time_bounds).first()
                )
                days = range(
                    min_slot * self._gap // _MICROS_PER_DAY,
                    max_slot * self._gap // _MICROS_PER_DAY + 1,
                )
                slots = filter_to_batch_projects(
                    self._slots.read(map(str, days)).filter(
                        F.col("slot").between(min_slot, max_slot)
                    )
                )
                # If a session now starts earlier, its old row remains as a tombstone with zero writes.
                tombstones = existing_sessions.withColumn(
                    "writes", F.lit(0).cast("long")
                ).drop(BATCH_ID_COLUMN)
                session_updates = (
                    sessionise(slots, self._gap)
                    .filter(is_within_gap)
                    .unionByName(tombstones)
                )
                self._sessions.append(
                    self._latest(
                        session_updates.withColumn(BATCH_ID_COLUMN, batch_id_col)
                    )
                )

    @staticmethod
    def _latest(versions: DataFrame) -> DataFrame:
        return first_per_key(
            versions, ["project_id", "first_at"], descending(BATCH_ID_COLUMN, "writes")
        )

    def result(self) -> DataFrame:
        def format_micros(col_name: str) -> Column:
            return format_iso_timestamp(F.timestamp_micros(col_name))

        sessions = self._sessions.read().filter(F.col("writes") > 0)
        return sessions.select(
            "project_id",
            format_micros("first_at").alias("first_write"),
            format_micros("last_at").alias("last_write"),
            "writes",
            "media",
            "without_plays",
        )
