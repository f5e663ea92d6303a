"""Performance reports over the curated tables in a data directory.

The latest snapshot is the most recent date present in both tables.
"""

from pyspark.sql import DataFrame, SparkSession

from viewmill.plans.performance import breakdowns, leaders, statistics
from viewmill.schemas import FACT_TABLE
from viewmill.sources.tables import read_curated, read_latest, read_table


def watch_time_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 videos by hours watched in the latest snapshot."""
    return leaders.most_watched(*read_latest(spark, data_dir))


def adjusted_engagement_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 videos in the latest snapshot by engagement, smoothed for low play counts."""
    return leaders.rank_by_smoothed_engagement(*read_latest(spark, data_dir))


def top_videos_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most played videos per project and date."""
    return leaders.project_leaders(*read_curated(spark, data_dir))


def project_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise video counts, plays, watch time, play rate and engagement per project in the latest snapshot."""
    return breakdowns.build_scorecard(*read_latest(spark, data_dir))


def library_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate headline metrics per date by media type, status and archived flag, with all subtotals."""
    return breakdowns.cube(*read_curated(spark, data_dir))


def engagement_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise engagement per date and video duration bucket."""
    return breakdowns.summarise_by_duration(*read_curated(spark, data_dir))


def play_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of plays among the top videos per date."""
    return statistics.compute_play_concentration(
        read_table(spark, data_dir, FACT_TABLE)
    )


def engagement_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate engagement with plays, visitors, play rate and duration in the latest snapshot."""
    return statistics.correlations(*read_latest(spark, data_dir))


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the 50th, 90th and 99th percentiles of plays, hours and engagement per date."""
    return statistics.approximate_percentiles(read_table(spark, data_dir, FACT_TABLE))
