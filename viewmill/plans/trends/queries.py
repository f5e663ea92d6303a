"""Trend queries over the curated tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from viewmill.plans.trends import cohorts, movers, projects, series
from viewmill.plans.trends.day_factors import fit_day_factors
from viewmill.schemas import FACT_TABLE
from viewmill.sources.scratch import new_scratch_path
from viewmill.sources.tables import latest_snapshot_date, read_curated, read_table


def daily_media_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each media's metric deltas between consecutive snapshots."""
    return series.activity(read_table(spark, data_dir, FACT_TABLE))


def stats_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous daily series per media, forward-filling stats over failed lookups and missed runs."""
    return series.forward_fill_gaps(read_table(spark, data_dir, FACT_TABLE))


def play_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a video's new plays far exceed its recent baseline."""
    return series.detect_spikes(read_table(spark, data_dir, FACT_TABLE))


def smoothed_play_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages of each video's daily plays, and its momentum."""
    return series.smooth_daily_gains(read_table(spark, data_dir, FACT_TABLE))


def title_edit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a video's daily plays in the week before and the week after each title change."""
    return series.measure_title_change_impact(*read_curated(spark, data_dir))


def trending_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 videos by plays gained for each dashboard date range."""
    return movers.find_trending_media(
        *read_curated(spark, data_dir), latest_snapshot_date(spark, data_dir)
    )


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's library-wide rank by plays and its week-over-week rank change."""
    return movers.rank_changes(read_table(spark, data_dir, FACT_TABLE))


def dormant_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidates for archiving: unarchived media with no new plays in 30 days."""
    return movers.find_dormant_media(
        *read_curated(spark, data_dir), latest_snapshot_date(spark, data_dir)
    )


def launch_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise cumulative plays for each day of the first four weeks after upload."""
    return cohorts.plays_by_age(*read_curated(spark, data_dir))


def upload_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly upload cohort that gains plays in each week."""
    return cohorts.weekly_retention(*read_curated(spark, data_dir))


def project_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily new plays and weekly growth per project, using each video's point-in-time project."""
    return projects.daily_trend(*read_curated(spark, data_dir))


def approx_active_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct videos that gained plays per date range from stored daily HLL sketches."""
    summaries = projects.write_activity_summary(
        *read_curated(spark, data_dir), new_scratch_path(spark, "activity")
    )
    return projects.active_media(summaries, latest_snapshot_date(spark, data_dir))


def calendar_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each date's effect on plays, controlling for which videos were observed that day."""
    return fit_day_factors(read_table(spark, data_dir, FACT_TABLE))
