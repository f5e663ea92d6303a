"""Individual curation steps, for inspecting each step's output on the raw tables in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions import paths
from viewmill.functions.times import utc_now
from viewmill.operators.envelopes import WRITE_TIEBREAKERS, last_write
from viewmill.plans.curate import counts, job, tables
from viewmill.schemas import DATE_COLUMN, FACT_TABLE
from viewmill.sources import warehouse
from viewmill.sources.lake import Lake
from viewmill.sources.partitioned import partition_values
from viewmill.sources.raw_zone import FILE_TIEBREAKERS, FILES_LAYOUT, parse_files
from viewmill.sources.scratch import materialise
from viewmill.sources.tables import read_curated, read_repartitioned, read_table


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_files(read_repartitioned(spark, data_dir, "raw_files"))


def _read_raw_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_envelopes")


def partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw file's date and media partition keys, or null if its path does not match the layout."""
    return (
        read_table(spark, data_dir, "raw_files")
        .select("path")
        .withColumns(paths.extract_partition_keys(F.col("path")))
    )


def raw_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw document parsed with the declared schema, along with its rejection flag."""
    return _read_documents(spark, data_dir).select(
        "path",
        DATE_COLUMN,
        "rejected",
        "media_id",
        "name",
        "media_info.duration",
        "stats.play_count",
        "ingestion_timestamp",
    )


def require_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for the raw dates that have valid records. Raise ``NoRecordsError`` if there are none."""
    nonempty_counts = materialise(
        counts.count_documents(_read_documents(spark, data_dir)).filter(
            F.col("raw_rows") > 0
        )
    )
    job.require_rows(partition_values(nonempty_counts), "the raw files")
    return nonempty_counts


def dedup_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the valid raw files to one per date and media ID."""
    valid_documents = _read_documents(spark, data_dir).filter(~F.col("rejected"))
    return tables.dedup_media(valid_documents, FILE_TIEBREAKERS).select(
        DATE_COLUMN, "media_id", "path", "ingestion_timestamp"
    )


def dim_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one dimension row per date and media from the raw writes."""
    latest = tables.dedup_media(_read_raw_writes(spark, data_dir), WRITE_TIEBREAKERS)
    return tables.dim_media(latest, utc_now()).drop("load_timestamp")


def fact_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one fact row per raw write, without deduplicating reruns."""
    return tables.fact_engagement(_read_raw_writes(spark, data_dir), utc_now()).drop(
        "load_timestamp"
    )


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add audit columns to the raw writes, using the latest ingestion timestamp so rebuilds are reproducible."""
    writes = _read_raw_writes(spark, data_dir)
    max_timestamp = writes.agg(F.max("ingestion_timestamp")).first()[0]
    load_timestamp = (
        datetime.fromisoformat(max_timestamp).replace(tzinfo=UTC)
        if max_timestamp
        else utc_now()
    )
    return tables.with_audit_columns(
        writes.select(DATE_COLUMN, "write_id", "media_id"), load_timestamp
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw write counts and current curated row counts per date."""
    raw_counts = (
        _read_raw_writes(spark, data_dir)
        .groupBy(DATE_COLUMN)
        .agg(F.count("*").alias("raw_rows"))
    )
    return counts.count_rows_by_stage(raw_counts, *read_curated(spark, data_dir))


def curated_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write fact rows for the latest raw writes, partitioned by date, and read the table back."""
    warehouse_root = Lake.in_scratch(spark).warehouse
    warehouse.write_curated(
        tables.fact_engagement(
            last_write(_read_raw_writes(spark, data_dir)), utc_now()
        ),
        warehouse_root,
        FACT_TABLE,
    )
    return warehouse.scan_curated(
        spark, warehouse_root, FACT_TABLE, warehouse.ALL_SNAPSHOTS
    ).drop("load_timestamp")


def curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full curation job on the raw files and return its report of rows read and written per date."""
    return job.curate_documents(
        _read_documents(spark, data_dir), Lake.in_scratch(spark), FILES_LAYOUT
    )
