"""History jobs that read tables from a data directory and write to new scratch directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.times import utc_now
from viewmill.operators.envelopes import last_write
from viewmill.plans.curate.job import load_writes
from viewmill.plans.curate.tables import dim_media
from viewmill.plans.history import changes, erasure, feed, loads, uploads
from viewmill.plans.history.audit import LoadAuditor
from viewmill.plans.history.current import CurrentMedia
from viewmill.plans.history.retention import apply_retention
from viewmill.plans.ingest.envelopes import serialise_envelopes
from viewmill.plans.ingest.job import ingest
from viewmill.schemas import DATE_COLUMN, DIM_TABLE, FACT_TABLE
from viewmill.sources.barred import MediaBlocklist
from viewmill.sources.catalog import Catalog
from viewmill.sources.export import build_export_pull
from viewmill.sources.lake import Lake
from viewmill.sources.partitioned import write_timestamped_output
from viewmill.sources.raw_zone import raw_write, read_latest_envelopes
from viewmill.sources.scratch import new_scratch_path
from viewmill.sources.tables import read_curated, read_table
from viewmill.sources.warehouse import Draft, Warehouse


def media_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the current media table, upsert the raw envelopes, and return the result."""
    current_media = CurrentMedia(spark, new_scratch_path(spark, "current-media"))
    current_media.seed(read_table(spark, data_dir, DIM_TABLE))
    return current_media.merge(read_table(spark, data_dir, "raw_envelopes"))


def media_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dimension's SCD Type 2 history with validity dates."""
    history_df = changes.versions(read_table(spark, data_dir, DIM_TABLE))
    return write_timestamped_output(
        history_df, new_scratch_path(spark, "media-history"), utc_now()
    )


def catalog_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the media added, removed, returned or changed between consecutive snapshots."""
    return changes.build_change_feed(read_table(spark, data_dir, DIM_TABLE))


def project_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's name history, so name-based reports can track projects across renames."""
    return changes.build_project_name_history(read_table(spark, data_dir, DIM_TABLE))


def processing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration and outcome of each period that media spent queued or processing."""
    return changes.find_pending_periods(read_table(spark, data_dir, DIM_TABLE))


def monthly_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return library growth by actual upload month."""
    return uploads.count_uploads_by_month(read_table(spark, data_dir, DIM_TABLE))


def reupload_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group uploads of the same video so their plays can be aggregated."""
    return uploads.find_reupload_groups(*read_curated(spark, data_dir))


def snapshot_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample copies of both tables to weekly snapshots, retaining every snapshot from the last 30 days."""
    return apply_retention(Catalog.of_copies(*read_curated(spark, data_dir)))


def warehouse_publish_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish backfill and daily loads to a warehouse copy, roll back the backfill, and return totals per version.

    The backfill is then restarted and abandoned after its first table; this must stay invisible to regular readers.
    """
    warehouse = Warehouse(spark, Lake.in_scratch(spark).warehouse)
    writes_df = read_table(spark, data_dir, "raw_envelopes")
    base = warehouse.load(*read_curated(spark, data_dir), label="base")
    is_backfill = F.col(DATE_COLUMN) <= max(base.changed, default="")
    backfill = load_writes(writes_df.filter(is_backfill), warehouse, "backfill")
    daily = load_writes(writes_df.filter(~is_backfill), warehouse, "daily")
    rollback = warehouse.undo(backfill.number, "undo")
    Draft(warehouse, "backfill").replace(
        {DIM_TABLE: dim_media(last_write(writes_df.filter(is_backfill)), utc_now())}
    )
    version_numbers = {
        version.label: version.number for version in (base, backfill, daily, rollback)
    }
    return loads.compute_version_totals(warehouse, {**version_numbers, "current": None})


def load_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw writes into a warehouse copy and summarise media and play count changes per date."""
    warehouse = Warehouse(spark, Lake.in_scratch(spark).warehouse)
    warehouse.load(*read_curated(spark, data_dir))
    version = load_writes(
        read_table(spark, data_dir, "raw_envelopes"), warehouse, "load"
    )
    return loads.summarise_version_changes(warehouse, version.number)


def audited_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw writes into a copy, withholding dates that fail the audit; return findings and published row counts."""
    warehouse = Warehouse(spark, Lake.in_scratch(spark).warehouse)
    auditor = LoadAuditor()
    warehouse.load(*read_curated(spark, data_dir))
    version = load_writes(
        read_table(spark, data_dir, "raw_envelopes"), warehouse, "load", gate=auditor
    )
    counts_df = (
        warehouse.read(DIM_TABLE, [*version.changed, *version.held])
        .groupBy(DATE_COLUMN)
        .agg(F.count("*").alias("published_rows"))
    )
    return auditor.findings.join(counts_df, DATE_COLUMN, "left").fillna(0)


def fact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact inserts and deletes needed to sync a downstream copy after loading the raw writes."""
    warehouse = Warehouse(spark, Lake.in_scratch(spark).warehouse)
    base = warehouse.load(*read_curated(spark, data_dir))
    load_writes(read_table(spark, data_dir, "raw_envelopes"), warehouse, "load")
    return feed.get_row_changes(warehouse, FACT_TABLE, base.number)


def media_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase archived media from copies of the raw zone and both tables; return before and after row counts."""
    lake, (dim, fact) = Lake.in_scratch(spark), read_curated(spark, data_dir)
    raw_write(
        serialise_envelopes(read_table(spark, data_dir, "raw_envelopes")),
        lake.raw,
        gzipped=True,
    )
    Warehouse(spark, lake.warehouse).load(dim, fact)
    return erasure.erase_media(spark, lake, erasure.get_archived_media_ids(dim))


def ingest_after_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocklist archived media as erasure does, ingest an export that still contains them, and return ingested rows."""
    lake = Lake.in_scratch(spark)
    blocklist = MediaBlocklist(spark, lake.barred)
    blocklist.add(
        erasure.get_archived_media_ids(read_table(spark, data_dir, DIM_TABLE))
    )
    ingest(
        build_export_pull(read_table(spark, data_dir, "host_catalogue")),
        lake.raw,
        barred=blocklist,
    )
    return read_latest_envelopes(spark, lake.raw).select(
        "media_id", "name", "media_info.hashed_id"
    )
