"""Ingest queries over the recorded responses in a data directory. Jobs write to a new scratch lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.operators.listings import explode_pages
from viewmill.plans.ingest import replies
from viewmill.plans.ingest.envelopes import serialise_envelopes
from viewmill.plans.ingest.job import ingest
from viewmill.plans.ingest.repair import (
    from_earlier_writes,
    from_recording,
    repair_stats,
)
from viewmill.plans.ingest.runs import get_failure_messages, summarise_runs
from viewmill.plans.ingest.sync import build_sync_report
from viewmill.plans.ingest.throttling import find_throttled_periods
from viewmill.schemas import DATE_COLUMN, FAILED, SNAPSHOT_KEY
from viewmill.sources.export import build_export_pull
from viewmill.sources.host import read_recorded_pull
from viewmill.sources.lake import Lake
from viewmill.sources.ledger import (
    DIAGNOSTIC_COLUMNS,
    ledger_runs_table,
    write_run_ledger,
)
from viewmill.sources.raw_zone import raw_write, read_latest_envelopes
from viewmill.sources.scratch import staged
from viewmill.sources.tables import read_repartitioned, read_table


def ingest_daily(
    spark: SparkSession, data_dir: str, execution_date: str | None = None
) -> DataFrame:
    """Write one envelope per listed media item, record each run, and return one status row per run."""
    lake = Lake.in_scratch(spark)
    return ingest(
        read_recorded_pull(spark, data_dir, execution_date), lake.raw, lake.ledger
    ).drop(*DIAGNOSTIC_COLUMNS)


def ingest_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record failed runs in a ledger, as the daily ingest does, and read back their failure causes."""
    ledger = Lake.in_scratch(spark).ledger
    pull = read_recorded_pull(spark, data_dir)
    with staged(
        summarise_runs(pull.runs, explode_pages(pull.pages)).filter(
            F.col("status") == FAILED
        )
    ) as failed_runs:
        if not write_run_ledger(failed_runs, get_failure_messages(failed_runs), ledger):
            raise OSError(f"the ledger at {ledger} could not be written")
    return (
        ledger_runs_table(spark, ledger)
        .read()
        .select("run_id", DATE_COLUMN, *DIAGNOSTIC_COLUMNS)
    )


def ingest_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all runs and return the latest raw zone envelope per date and media id."""
    lake = Lake.in_scratch(spark)
    ingest(read_recorded_pull(spark, data_dir), lake.raw)
    return read_latest_envelopes(spark, lake.raw).select(
        DATE_COLUMN,
        "media_id",
        "name",
        "media_info.hashed_id",
        "stats.play_count",
        "stats.hours_watched",
    )


def media_list_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every list page element with its ordinal in the run, flagged as accepted or rejected."""
    return replies.parse_ordered_elements(read_table(spark, data_dir, "media_pages"))


def stats_refetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List media to refetch because their last lookup of the day failed, which run statuses do not report."""
    runs = read_table(spark, data_dir, "ingest_runs")
    return replies.build_refetch_worklist(
        runs, read_repartitioned(spark, data_dir, "stats_replies")
    )


def _join_current_envelopes(outcomes: DataFrame, raw_root: str) -> DataFrame:
    latest_envelopes = read_latest_envelopes(outcomes.sparkSession, raw_root)
    return outcomes.join(latest_envelopes, SNAPSHOT_KEY).select(
        DATE_COLUMN,
        "media_id",
        "repaired_from",
        "name",
        "media_info.hashed_id",
        "stats.play_count",
        "stats.hours_watched",
    )


def stats_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, backfill failed lookups from the day's other responses, and return the media that lacked stats."""
    raw_root = Lake.in_scratch(spark).raw
    pull = read_recorded_pull(spark, data_dir)
    ingest(pull, raw_root)
    return _join_current_envelopes(
        repair_stats(spark, raw_root, {"recording": from_recording(pull)}), raw_root
    )


def stats_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw writes, restore stats overwritten by reruns, and return the media that lacked stats."""
    raw_root = Lake.in_scratch(spark).raw
    raw_write(
        serialise_envelopes(read_table(spark, data_dir, "raw_envelopes")), raw_root
    )
    return _join_current_envelopes(
        repair_stats(spark, raw_root, {"earlier_write": from_earlier_writes(raw_root)}),
        raw_root,
    )


def throttling_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods when the host throttled stats lookups, with the request rate it still served."""
    return find_throttled_periods(read_table(spark, data_dir, "stats_replies"))


def ingest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a bulk export of the host's catalogue as one run, and read the raw zone back."""
    lake = Lake.in_scratch(spark)
    ingest(
        build_export_pull(read_table(spark, data_dir, "host_catalogue")),
        lake.raw,
        lake.ledger,
    )
    return read_latest_envelopes(spark, lake.raw).select(
        "media_id",
        "name",
        "media_info.hashed_id",
        "stats.play_count",
        "stats.hours_watched",
    )


def catalogue_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lake with the host's catalogue to find missing, stale and delisted media."""
    return build_sync_report(
        read_table(spark, data_dir, "host_catalogue"),
        read_table(spark, data_dir, "raw_envelopes"),
    )
