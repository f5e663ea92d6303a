"""Backfill missing stats in raw envelopes without re-ingesting the whole library.

A repair appends a copy of the incomplete envelope with new stats and a new run id. With the same
timestamp and a higher run id, it supersedes only that envelope, never one from an ingest that started
later. Curation processes it like any other line.
"""

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewmill.functions.payloads import decode
from viewmill.functions.times import utc_now
from viewmill.operators.envelopes import last_write
from viewmill.operators.listings import (
    get_latest_stats,
    key_responses_by_media,
    success_json_object,
)
from viewmill.operators.ranking import descending, first_per_key
from viewmill.operators.snapshots import drop_null_media_ids
from viewmill.plans.ingest.envelopes import envelope_line
from viewmill.schemas import DATE_COLUMN, SNAPSHOT_KEY, STATS_TYPE
from viewmill.sources.host import Pull, read_token, run_date, make_run_id, fetch_stats
from viewmill.sources.host_api import HostApi
from viewmill.sources.partitioned import partition_values
from viewmill.sources.raw_zone import (
    LINE_TIEBREAKERS,
    raw_lines_table,
    parse_lines,
    raw_write,
)
from viewmill.sources.scratch import materialise

# Maps the (date, media id) keys that lack stats to at most one ``stats`` string each. May return extra keys.
StatsSource = Callable[[DataFrame], DataFrame]


def _has_measures(stats: Column) -> Column:
    """Check whether any measure in the stats schema is non-null."""
    return reduce(
        or_, (stats[name].isNotNull() for name in StructType.fromDDL(STATS_TYPE).names)
    )


def _extract_raw_json(field: str) -> Column:
    """Extract a field of ``line`` as raw JSON, including keys outside the schema. Return null for non-objects."""
    line = F.col("line")
    return F.when(
        decode(line, f"{field} struct<_: int>")[field].isNotNull(),
        decode(line, f"{field} string")[field],
    )


def _read_raw_writes(
    spark: SparkSession, raw_root: str, dates: list[str] | None
) -> DataFrame:
    lines = parse_lines(
        raw_lines_table(spark, raw_root).read(dates), keep=["line"]
    ).filter(~F.col("rejected"))
    return drop_null_media_ids(lines).withColumn(
        "measured", _has_measures(F.col("stats"))
    )


def without_stats(
    spark: SparkSession, raw_root: str, dates: list[str] | None = None
) -> DataFrame:
    """Return current envelopes with an id but no measures. Raw JSON is shuffled only for writes without measures."""
    writes = _read_raw_writes(spark, raw_root, dates)
    pruned = writes.withColumn(
        "media_info", F.when(~F.col("measured"), _extract_raw_json("media_info"))
    )
    current = last_write(pruned, LINE_TIEBREAKERS).filter(~F.col("measured"))
    return current.select(
        *SNAPSHOT_KEY, "name", "media_info", "ingestion_timestamp", "run_id"
    )


def from_earlier_writes(raw_root: str) -> StatsSource:
    """Build a source that recovers stats overwritten by a rerun, using the date's latest write with measures."""

    def lookup_stats(missing_keys: DataFrame) -> DataFrame:
        writes = _read_raw_writes(
            missing_keys.sparkSession, raw_root, partition_values(missing_keys)
        ).filter("measured")
        pruned = writes.select(
            *SNAPSHOT_KEY,
            "ingestion_timestamp",
            *LINE_TIEBREAKERS,
            _extract_raw_json("stats").alias("stats"),
        )
        return last_write(
            pruned.join(missing_keys, SNAPSHOT_KEY, "left_semi"), LINE_TIEBREAKERS
        )

    return lookup_stats


def from_recording(pull: Pull) -> StatsSource:
    """Build a source that uses the date's latest response with measures, even from a run that wrote nothing."""

    def lookup_stats(missing_keys: DataFrame) -> DataFrame:
        dated = key_responses_by_media(pull.replies).join(
            pull.runs.select("run_id", run_date().alias(DATE_COLUMN)), "run_id"
        )
        responses = dated.join(missing_keys, SNAPSHOT_KEY, "left_semi").withColumn(
            "stats", success_json_object()
        )
        valid_responses = responses.filter(
            _has_measures(decode(F.col("stats"), STATS_TYPE))
        )
        return first_per_key(
            valid_responses, SNAPSHOT_KEY, descending("fetched_at", "run_id")
        )

    return lookup_stats


def from_host(
    api: HostApi, token_provider: Callable[[], str], date: str
) -> StatsSource:
    """Build a source that fetches current totals from the host, once per media item and within the rate limit.

    The totals are assigned to a single ``date``, since today's totals would inflate an earlier day's.
    Raises ``PermissionError`` if there is no token.
    """
    token, token_error = read_token(token_provider)
    if token_error:
        raise PermissionError(token_error)

    def lookup_stats(missing_keys: DataFrame) -> DataFrame:
        requests = missing_keys.filter(F.col(DATE_COLUMN) == date).withColumn(
            "run_id", F.lit(0).cast("bigint")
        )
        return get_latest_stats(
            fetch_stats(requests, replace(api, token=token))
        ).withColumn(DATE_COLUMN, F.lit(date))

    return lookup_stats


def _write_repaired_envelopes(
    repaired: DataFrame, raw_root: str, now: datetime
) -> None:
    repair_run_id = F.greatest(F.lit(make_run_id(now)), F.try_add("run_id", F.lit(1)))
    envelopes = repaired.withColumns(
        {"run_id": repair_run_id, "media_info": F.coalesce("media_info", F.lit("null"))}
    )
    raw_write(envelopes.select(envelope_line(), DATE_COLUMN), raw_root)


def repair_stats(
    spark: SparkSession,
    raw_root: str,
    sources: Mapping[str, StatsSource],
    dates: list[str] | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Repair envelopes without stats and return each with its ``repaired_from`` source, or null if unrepaired.

    Sources are tried in order for the keys still missing stats, and each source's results are written
    before the next is queried. Rerunning an interrupted job therefore requests only the remaining keys.
    """
    now, outcomes = now or utc_now(), []
    pending = materialise(without_stats(spark, raw_root, dates))
    for name, source in sources.items():
        if pending.isEmpty():
            break
        candidates = source(pending.select(SNAPSHOT_KEY)).select(*SNAPSHOT_KEY, "stats")
        joined = materialise(
            pending.join(
                candidates.filter(_has_measures(decode(F.col("stats"), STATS_TYPE))),
                SNAPSHOT_KEY,
                "left",
            )
        )
        repaired = joined.filter(F.col("stats").isNotNull())
        pending = joined.filter(F.col("stats").isNull()).drop("stats")
        _write_repaired_envelopes(repaired, raw_root, now)
        outcomes.append(
            repaired.select(DATE_COLUMN, "media_id", F.lit(name).alias("repaired_from"))
        )
    unrepaired = pending.select(
        DATE_COLUMN, "media_id", F.lit(None).cast("string").alias("repaired_from")
    )
    return reduce(DataFrame.union, outcomes, unrepaired)
