"""Curation queries over the raw tables in a data directory. Jobs write to a new scratch lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.plans.curate import counts, zone
from viewmill.plans.curate.job import curate_documents, curate_writes
from viewmill.plans.curate.tables import facts_with_dimension
from viewmill.plans.curate.widening import HOST_EXTRAS, widen_dimension
from viewmill.schemas import DATE_COLUMN, DIM_TABLE
from viewmill.sources.lake import Lake
from viewmill.sources.raw_zone import FILES_LAYOUT, raw_lines_table, parse_files
from viewmill.sources.tables import read_curated, read_repartitioned, read_table
from viewmill.sources.warehouse import (
    ALL_SNAPSHOTS,
    scan_curated,
    write_curated,
    read_warehouse,
    write_snapshots,
)


def curate_daily(
    spark: SparkSession, data_dir: str, execution_date: str | None = None
) -> DataFrame:
    """Curate the raw files into both tables and return the stored facts joined to the dimension."""
    lake = Lake.in_scratch(spark)
    curate_documents(
        parse_files(read_repartitioned(spark, data_dir, "raw_files")),
        lake,
        FILES_LAYOUT,
        execution_date,
    )
    return facts_with_dimension(*read_warehouse(spark, lake.warehouse))


def curate_rerun_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate new and backfilled dates into a copy of the warehouse and return its per-date totals."""
    warehouse_root = Lake.in_scratch(spark).warehouse
    write_snapshots(*read_curated(spark, data_dir), warehouse_root)
    replaced_dates = curate_writes(
        read_table(spark, data_dir, "raw_envelopes"), warehouse_root
    )
    totals = counts.compute_warehouse_totals(*read_warehouse(spark, warehouse_root))
    return totals.select(
        DATE_COLUMN,
        F.col(DATE_COLUMN).isin(replaced_dates).alias("replaced"),
        *totals.columns[1:],
    )


def curate_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected file, record and table row counts for each raw date, and whether it can be loaded."""
    return counts.compute_expected_counts(
        read_repartitioned(spark, data_dir, "raw_files")
    )


def raw_last_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw zone to one envelope per date and media, flagging stats lost to reruns."""
    envelopes = read_table(spark, data_dir, "raw_envelopes")
    return zone.build_compaction_report(
        envelopes, zone.compact(envelopes, Lake.in_scratch(spark).raw)
    )


def raw_layout_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate small raw files to date-partitioned JSON Lines and return an inventory of the stored lines."""
    lake = Lake.in_scratch(spark)
    zone.migrate_layout(
        read_repartitioned(spark, data_dir, "raw_files"),
        lake.raw,
        f"{lake.quarantine}/migration",
    )
    return zone.build_line_inventory(raw_lines_table(spark, lake.raw).read())


def dim_schema_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the host's progress, section, thumbnail and tags to a copy of the dimension, backfilling dates with raw files."""
    lake = Lake.in_scratch(spark)
    write_curated(read_table(spark, data_dir, DIM_TABLE), lake.warehouse, DIM_TABLE)
    widen_dimension(
        spark, lake, HOST_EXTRAS, read_repartitioned(spark, data_dir, "raw_files")
    )
    return scan_curated(spark, lake.warehouse, DIM_TABLE, ALL_SNAPSHOTS).select(
        DATE_COLUMN,
        "media_id",
        "title",
        "progress",
        "section",
        "thumbnail_url",
        F.array_join("tags", ",").alias("tag_list"),
    )
