"""Dashboard panels. Each takes the rows of a single snapshot; duplicate fact rows are included."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.functions.numbers import mean_or_zero, round_metric, total
from viewmill.operators.ranking import (
    POSITION,
    ascending,
    descending,
    top,
    top_per_group,
)
from viewmill.operators.snapshots import media_engagement
from viewmill.schemas import DATE_COLUMN, SNAPSHOT_KEY

PLAYS_CHART_COLUMNS = [POSITION, "title", "plays", "engagement_pct"]
WATCH_TIME_CHART_COLUMNS = [POSITION, "media_name", "hours_watched"]


def total_videos() -> Column:
    """Count dimension rows, including archived media, non-video media and null IDs."""
    return F.count("video").alias("total_videos")


def total_plays() -> Column:
    """Sum plays, defaulting to 0."""
    return total("plays").alias("total_plays")


def total_visitors() -> Column:
    """Sum unique visitors across media. A visitor who viewed two media is counted twice."""
    return total("unique_visitors").alias("total_visitors")


def avg_engagement() -> Column:
    """Compute unweighted mean engagement, including unplayed media and defaulting to 0."""
    return mean_or_zero("engagement_pct").alias("avg_engagement")


def key_metrics(dim: DataFrame, fact: DataFrame, by_date: bool = True) -> DataFrame:
    """Compute the four key metrics per date, or as a single row that is returned even for empty tables.

    The tables are unioned rather than joined, so one aggregation computes all four metrics.
    """
    combined = dim.select(DATE_COLUMN, F.lit(1).alias("video")).unionByName(
        fact.select(DATE_COLUMN, "plays", "unique_visitors", "engagement_pct"),
        allowMissingColumns=True,
    )
    metrics = (total_videos(), total_plays(), total_visitors(), avg_engagement())
    return combined.groupBy([DATE_COLUMN] if by_date else []).agg(*metrics)


def top_videos(dim: DataFrame, fact: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` media by plays, including archived media."""
    sort_order = [
        *descending("plays"),
        *ascending("media_id"),
        *descending("unique_visitors", "engagement_pct"),
    ]
    display_columns = [
        "media_id",
        "title",
        "duration_seconds",
        "project_name",
        "plays",
        "unique_visitors",
    ]
    # At most n duplicate rows per key can appear in the result, so prune the rest before the join.
    candidates = top_per_group(fact, SNAPSHOT_KEY, sort_order, n)
    ranked = top(
        media_engagement(dim, candidates).select(*display_columns, "engagement_pct"),
        sort_order,
        n,
    )
    return ranked.select(
        POSITION,
        *display_columns,
        round_metric("engagement_pct").alias("engagement_pct")
    )


def top_videos_by_plays(dim: DataFrame, fact: DataFrame, n: int = 10) -> DataFrame:
    """Return the plays chart data for the top ``n`` videos."""
    return top_videos(dim, fact, n).select(PLAYS_CHART_COLUMNS)


def filter_played(fact: DataFrame) -> DataFrame:
    """Return the rows with at least one play."""
    return fact.filter(F.col("plays") > 0)


def engagement_leaders(fact: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` played media by engagement rounded for display, so 0.501 and 0.504 tie."""
    sort_order = [
        *descending("engagement_pct"),
        *ascending("media_id"),
        *descending("hours_watched"),
        *ascending("media_name"),
        *descending("plays", "unique_visitors"),
    ]
    display_columns = ["media_id", "media_name", "plays", "unique_visitors"]
    played = filter_played(fact).select(
        *display_columns,
        round_metric("engagement_pct").alias("engagement_pct"),
        "hours_watched"
    )
    return top(played, sort_order, n).select(
        POSITION,
        *display_columns,
        "engagement_pct",
        round_metric("hours_watched").alias("hours_watched")
    )


def leaders_watch_time(fact: DataFrame, n: int = 10) -> DataFrame:
    """Return the watch-time chart data: hours watched for the top ``n`` media, ordered by engagement."""
    return engagement_leaders(fact, n).select(WATCH_TIME_CHART_COLUMNS)


def video_library(dim: DataFrame, n: int = 50) -> DataFrame:
    """Return the ``n`` newest media, sorting ``created_at`` as a string."""
    display_columns = [
        "media_id",
        "title",
        "duration_seconds",
        "media_type",
        "status",
        "project_name",
        "created_at",
    ]
    sort_order = [*descending("created_at"), *ascending("media_id")]
    return top(dim.select(display_columns), sort_order, n).select(
        POSITION, *display_columns
    )


def preview(df: DataFrame, n: int = 100, stable: bool = False) -> DataFrame:
    """Return ``n`` full rows for the data explorer. ``stable`` makes the result deterministic but requires a full scan."""
    return (df.orderBy(ascending(*df.columns)) if stable else df).limit(n)
