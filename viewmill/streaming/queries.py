"""Entry points that run the streaming jobs over the files in a data folder, each in a new scratch folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.plans.curate.counts import compute_warehouse_totals
from viewmill.plans.ingest.envelopes import serialise_envelopes
from viewmill.plans.ingest.job import ingest
from viewmill.schemas import DATE_COLUMN
from viewmill.sources.host import read_recorded_pull
from viewmill.sources.lake import Lake
from viewmill.sources.raw_zone import raw_write
from viewmill.sources.scratch import new_scratch_path
from viewmill.sources.tables import read_table, stream_table
from viewmill.sources.warehouse import read_warehouse
from viewmill.streaming import curation
from viewmill.streaming.base import StreamJob
from viewmill.streaming.lookups import ErrorWindows, ListingResponseJoin
from viewmill.streaming.media_state import LatestMediaState, PlayGains
from viewmill.streaming.sessions import LandingSessions
from viewmill.streaming.snapshots import DailyMetrics, TopVideos


def _run(job_class: type[StreamJob], spark: SparkSession, data_dir: str) -> DataFrame:
    streams = (stream_table(spark, data_dir, name) for name in job_class.inputs)
    return job_class(spark, new_scratch_path(spark, "stream")).run(*streams)


def curate_incremental_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep both curated tables up to date as envelopes land, and return them joined."""
    return _run(curation.EnvelopeCuration, spark, data_dir).select(
        DATE_COLUMN,
        "media_id",
        "title",
        "status",
        "project_id",
        "duration_seconds",
        "page_loads",
        "plays",
        "hours_watched",
        "engagement_pct",
        "unique_visitors",
    )


def curate_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the recorded responses and curate them with the raw zone streaming job."""
    lake = Lake.in_scratch(spark)
    ingest(read_recorded_pull(spark, data_dir), lake.raw)
    curated_df = curation.curate_incremental(spark, lake)
    return curated_df.select(
        DATE_COLUMN, "media_id", "title", "hashed_id", "plays", "hours_watched"
    )


def curate_late_lines(
    spark: SparkSession, data_dir: str, deadline: str = "06:00"
) -> DataFrame:
    """Curate the writes made before each date's ``deadline``, upsert the late ones, and return warehouse totals by date."""
    lake = Lake.in_scratch(spark)
    envelopes_df = read_table(spark, data_dir, "raw_envelopes")
    is_on_time = F.col("ingestion_timestamp") < F.concat(
        DATE_COLUMN, F.lit(f"T{deadline}")
    )
    for batch_df in (envelopes_df.filter(is_on_time), envelopes_df.filter(~is_on_time)):
        raw_write(serialise_envelopes(batch_df), lake.raw)
        curation.curate_incremental(spark, lake)
    return compute_warehouse_totals(*read_warehouse(spark, lake.warehouse))


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain summary metrics per date. A rerun replaces a media's earlier contribution."""
    return _run(DailyMetrics, spark, data_dir)


def stream_top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 20 videos by plays per date, staying correct when a rerun lowers a top video's count."""
    return _run(TopVideos, spark, data_dir)


def stream_latest_media_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one row per media with its latest attributes and last known stats."""
    return _run(LatestMediaState, spark, data_dir)


def stream_play_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track gains in plays, correcting adjacent dates when data arrives late or is re-ingested."""
    return _run(PlayGains, spark, data_dir)


def stream_landing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each project's raw writes into sessions, showing when its data landed and how often it was re-ingested."""
    return _run(LandingSessions, spark, data_dir)


def stream_ingest_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match listed media with their stats responses as both arrive, keeping media that have no response."""
    return _run(ListingResponseJoin, spark, data_dir)


def stream_stats_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, throttled and timed-out stats lookups in sliding windows."""
    return _run(ErrorWindows, spark, data_dir)
