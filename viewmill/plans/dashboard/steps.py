"""Standalone queries for the dashboard's metrics, charts and filters.

All except the date range filter read the latest snapshot: the most recent date present in both tables.
"""

from pyspark.sql import DataFrame, SparkSession

from viewmill.functions import numbers
from viewmill.operators import snapshots
from viewmill.plans.dashboard import panels
from viewmill.schemas import DATE_COLUMN, DIM_TABLE, FACT_TABLE
from viewmill.sources import catalog, warehouse
from viewmill.sources.lake import Lake
from viewmill.sources.tables import (
    latest_snapshot_date,
    read_curated,
    read_latest,
    read_table,
)

MOST_PLAYED_IN_SNAPSHOT = """
    SELECT media_id, title, project_name, plays
    FROM dim_media JOIN fact_engagement USING (media_id, execution_date)
    WHERE execution_date = :snapshot
    ORDER BY plays DESC NULLS LAST, media_id
    LIMIT 20
"""


def _read_latest_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_latest(spark, data_dir)[1].drop("load_timestamp")


def total_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the media count."""
    return panels.key_metrics(*read_latest(spark, data_dir), by_date=False).select(
        "total_videos"
    )


def total_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum plays across all media."""
    return _read_latest_facts(spark, data_dir).agg(panels.total_plays())


def total_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum visitors across all media."""
    return _read_latest_facts(spark, data_dir).agg(panels.total_visitors())


def avg_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unweighted mean engagement."""
    return _read_latest_facts(spark, data_dir).agg(panels.avg_engagement())


def top_videos_by_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten videos for the plays chart."""
    return panels.top_videos_by_plays(*read_latest(spark, data_dir))


def leaders_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours watched for the top ten engagement leaders, as shown in the watch-time chart."""
    return panels.leaders_watch_time(_read_latest_facts(spark, data_dir))


def preview_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the dimension table: the first 100 rows by id."""
    return panels.preview(read_latest(spark, data_dir)[0], stable=True)


def preview_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the fact table: the first 100 rows by id."""
    return panels.preview(read_latest(spark, data_dir)[1], stable=True)


def snapshot_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fact rows in the latest snapshot."""
    return _read_latest_facts(spark, data_dir)


def played_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows with at least one play."""
    return panels.filter_played(_read_latest_facts(spark, data_dir))


def round_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement and hours watched per media item, rounded to two decimals as on the dashboard."""
    metric_columns = (
        numbers.round_metric(name).alias(name)
        for name in ("engagement_pct", "hours_watched")
    )
    return _read_latest_facts(spark, data_dir).select("media_id", *metric_columns)


def zero_if_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key metrics per media item, defaulting to 0 where the lookup returned no value."""
    metric_columns = (
        numbers.zero_if_null(name).alias(name)
        for name in ("plays", "unique_visitors", "engagement_pct")
    )
    return _read_latest_facts(spark, data_dir).select("media_id", *metric_columns)


def media_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the snapshot's facts with media attributes to produce the input for the top videos ranking."""
    joined_df = snapshots.media_engagement(*read_latest(spark, data_dir))
    return joined_df.select(
        "media_id",
        "title",
        "project_name",
        "duration_seconds",
        "plays",
        "engagement_pct",
    )


def date_range_filter(
    spark: SparkSession, data_dir: str, date_range: str = "Last 7 days"
) -> DataFrame:
    """Return the fact rows in a dashboard date range ending on the fact table's latest date."""
    fact = read_table(spark, data_dir, FACT_TABLE)
    filtered_df = snapshots.filter_date_range(
        fact, snapshots.DATE_RANGES[date_range], snapshots.latest_date(fact)
    )
    return filtered_df.select(DATE_COLUMN, "media_id", "plays", "unique_visitors")


def curated_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both tables partitioned by date, then read only the latest dimension partition."""
    root = Lake.in_scratch(spark).warehouse
    warehouse.write_snapshots(*read_curated(spark, data_dir), root)
    return warehouse.scan_curated(spark, root, DIM_TABLE)


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the most played media in SQL, with the snapshot date as a bound parameter."""
    catalog.register_curated_views(*read_curated(spark, data_dir))
    return catalog.run_sql(
        spark,
        MOST_PLAYED_IN_SNAPSHOT,
        {"snapshot": latest_snapshot_date(spark, data_dir)},
    )
