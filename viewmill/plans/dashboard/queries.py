"""Dashboard queries over the curated tables in a data directory.

The latest snapshot is the most recent date present in both tables.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.numbers import total
from viewmill.operators.snapshots import media_engagement
from viewmill.plans.curate.job import load_writes
from viewmill.plans.daily import run_daily
from viewmill.plans.dashboard import panels, publishing, ranges, refresh
from viewmill.plans.dashboard.reporting import ReportingTable
from viewmill.schemas import DATE_COLUMN, FACT_TABLE
from viewmill.sources.catalog import (
    Catalog,
    register_curated_views,
    named,
    new_scratch_database_name,
    run_sql,
)
from viewmill.sources.host import read_recorded_pull
from viewmill.sources.lake import Lake
from viewmill.sources.scratch import new_scratch_path
from viewmill.sources.tables import (
    read_latest_snapshot,
    read_curated,
    read_latest,
    read_table,
)
from viewmill.sources.warehouse import Warehouse, write_snapshots

# Pre-aggregate duplicate fact rows before the join to avoid data skew on media_id.
MEDIA_TYPE_REPORT = """
    WITH played AS (
        SELECT media_id, execution_date, sum(plays) AS plays,
               sum(engagement_pct) AS engagement, count(engagement_pct) AS rated
        FROM fact_engagement
        WHERE plays >= :min_plays
        GROUP BY media_id, execution_date
    )
    SELECT execution_date, media_type, count(*) AS videos, sum(plays) AS total_plays,
           try_divide(sum(engagement), sum(rated)) AS avg_engagement
    FROM played JOIN dim_media USING (media_id, execution_date)
    WHERE status = :status
    GROUP BY execution_date, media_type
"""
MEDIA_TYPE_REPORT_PARAMS = {"status": "ready", "min_plays": 1}


def key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return video, play and visitor totals and average engagement for the latest snapshot."""
    return panels.key_metrics(*read_latest(spark, data_dir))


def top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most played videos in the latest snapshot."""
    return panels.top_videos(*read_latest(spark, data_dir))


def engagement_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 played videos with the highest engagement in the latest snapshot."""
    _, fact = read_latest(spark, data_dir)
    return panels.engagement_leaders(fact)


def video_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 newest media in the latest snapshot."""
    dim, _ = read_latest(spark, data_dir)
    return panels.video_library(dim)


def preview_dim_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 100 arbitrary dimension rows from the latest snapshot."""
    dim, _ = read_latest(spark, data_dir)
    return panels.preview(dim)


def preview_fact_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 100 arbitrary fact rows from the latest snapshot."""
    _, fact = read_latest(spark, data_dir)
    return panels.preview(fact)


def explorer_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 100 media per type from the latest snapshot, with sampling weights."""
    dim, _ = read_latest(spark, data_dir)
    return publishing.stratified_sample(dim)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart data for every panel, computed from the same snapshot."""
    snapshot_date, *tables = read_latest_snapshot(spark, data_dir)
    with named(*tables) as view_names:
        return refresh.build_chart_rows(
            refresh.refresh(spark, *view_names, snapshot=snapshot_date)
        )


def date_range_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for the last 7 days, the last 30 days and all time."""
    return ranges.compute_range_metrics(read_table(spark, data_dir, FACT_TABLE))


def media_engagement_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the reporting table of fact rows joined to the same date's media attributes."""
    return publishing.write_reporting_table(
        *read_curated(spark, data_dir), new_scratch_path(spark, "reporting")
    )


def sql_report(
    spark: SparkSession,
    data_dir: str,
    query: str = MEDIA_TYPE_REPORT,
    params: Mapping[str, object] = MEDIA_TYPE_REPORT_PARAMS,
) -> DataFrame:
    """Run SQL with named parameters over both tables. By default, report played, ready media per date and type."""
    register_curated_views(*read_curated(spark, data_dir))
    return run_sql(spark, query, params)


def catalog_register_snapshots(
    spark: SparkSession, data_dir: str, date: str = "2025-10-01"
) -> DataFrame:
    """Write and register both tables, and return their sizes for all dates, the given date and the latest date."""
    warehouse_root = Lake.in_scratch(spark).warehouse
    write_snapshots(*read_curated(spark, data_dir), warehouse_root)
    catalog = Catalog(spark, new_scratch_database_name())
    catalog.register(warehouse_root)
    return publishing.compute_scope_sizes(catalog, date)


def colocated_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both tables bucketed by media ID and run a bucketed join on the latest snapshot."""
    lake = Lake.in_scratch(spark)
    write_snapshots(*read_curated(spark, data_dir), lake.warehouse)
    joined = media_engagement(*read_latest(spark, lake.root))
    return joined.select(
        DATE_COLUMN,
        "media_id",
        "title",
        "project_name",
        "plays",
        "unique_visitors",
        "engagement_pct",
    )


def reporting_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reporting table, load the raw writes, incrementally refresh their dates, and return per-date totals."""
    lake = Lake.in_scratch(spark)
    table = ReportingTable(Warehouse(spark, lake.warehouse), lake.reporting)
    table.refresh(table.warehouse.load(*read_curated(spark, data_dir)))
    rebuilt_dates = table.refresh(
        load_writes(
            read_table(spark, data_dir, "raw_envelopes"), table.warehouse, "load"
        )
    )
    by_date = table.read().groupBy(
        DATE_COLUMN, F.col(DATE_COLUMN).isin(rebuilt_dates).alias("rebuilt")
    )
    return by_date.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("project_id").alias("projects"),
        total("plays").alias("total_plays"),
    )


def api_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and curate the recorded API responses, and return the key metrics per date."""
    return run_daily(
        read_recorded_pull(spark, data_dir), Lake.in_scratch(spark)
    ).key_metrics
