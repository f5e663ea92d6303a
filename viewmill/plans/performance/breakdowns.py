"""Performance metrics aggregated by project, media type and duration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.functions.numbers import total, zero_if_null
from viewmill.operators.distribution import exact_quantiles
from viewmill.operators.snapshots import join_media_measures
from viewmill.schemas import DATE_COLUMN
from viewmill.sources.scratch import materialise

CUBE_COLUMNS = ("media_type", "status", "archived")

# Lower bounds of the duration buckets, in seconds.
DURATION_BUCKETS = (0, 60, 180, 600, 1800, 3600)


def _ratio_of_sums(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of sums over rows with both values non-null; null if there are none or the divisor is 0."""
    both_not_null = numerator.isNotNull() & denominator.isNotNull()
    return F.try_divide(
        F.sum(F.when(both_not_null, numerator)),
        F.sum(F.when(both_not_null, denominator)),
    )


def build_scorecard(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Aggregate one snapshot by project: video counts, plays, hours watched and audience-weighted rates."""
    plays = F.col("plays")
    positive_plays = F.when(plays > 0, plays)
    projects = materialise(
        join_media_measures(dim, fact, "left")
        .groupBy("project_id")
        .agg(
            F.min("project_name").alias("project_name"),
            F.count("*").alias("videos"),
            F.count(positive_plays).alias("played_videos"),
            total(plays).alias("total_plays"),
            total("hours_watched").alias("total_hours"),
            _ratio_of_sums(plays, F.col("page_loads")).alias("play_rate"),
            _ratio_of_sums(
                positive_plays * F.col("engagement_pct"), positive_plays
            ).alias("weighted_engagement"),
        )
    )
    grand_total_plays = projects.agg(F.sum("total_plays")).scalar()
    return projects.withColumn(
        "play_share", F.try_divide(F.col("total_plays"), grand_total_plays)
    )


def cube(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Aggregate headline metrics per date for every combination of type, status and archived flag.

    ``level`` is a bitmask that distinguishes subtotals from real nulls: 4 if the type is rolled up, 2 for the
    status and 1 for the flag. Subtotals are computed from the finest-grain aggregates, not from media rows.
    """
    pre_aggregated = (
        join_media_measures(dim, fact, "left")
        .groupBy(DATE_COLUMN, *CUBE_COLUMNS)
        .agg(
            F.count("*").alias("videos"),
            F.count("engagement_pct").alias("rated"),
            *(
                F.sum(name).alias(name)
                for name in (
                    "plays",
                    "unique_visitors",
                    "hours_watched",
                    "engagement_pct",
                )
            ),
        )
    )
    grouping_sets = [
        [
            DATE_COLUMN,
            *(name for bit, name in enumerate(CUBE_COLUMNS) if mask >> bit & 1),
        ]
        for mask in range(2 ** len(CUBE_COLUMNS))
    ]
    metrics = {
        "videos": F.sum("videos"),
        "total_plays": total("plays"),
        "total_visitors": total("unique_visitors"),
        "total_hours": total("hours_watched"),
        "avg_engagement": zero_if_null(
            F.try_divide(F.sum("engagement_pct"), F.sum("rated"))
        ),
    }
    return (
        pre_aggregated.groupingSets(grouping_sets, DATE_COLUMN, *CUBE_COLUMNS)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select(DATE_COLUMN, "level", *CUBE_COLUMNS, *metrics)
    )


def summarise_by_duration(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Compute the mean, play-weighted mean and median engagement of played media per date and duration bucket."""
    plays = F.col("plays")
    engagement = F.col("engagement_pct")
    bucket = F.greatest(
        *(
            F.when(F.col("duration_seconds") >= start, start)
            for start in DURATION_BUCKETS
        )
    )
    played = (
        join_media_measures(dim, fact)
        .filter((plays > 0) & engagement.isNotNull())
        .withColumn("band_start", bucket)
    )
    sums = {"total_plays": plays, "plain": engagement, "weighted": plays * engagement}
    return exact_quantiles(
        played,
        [DATE_COLUMN, "band_start"],
        "engagement_pct",
        {"median_engagement": 0.5},
        sums,
    ).select(
        DATE_COLUMN,
        "band_start",
        F.col("n").alias("videos"),
        "total_plays",
        (F.col("plain") / F.col("n")).alias("avg_engagement"),
        (F.col("weighted") / F.col("total_plays")).alias("weighted_engagement"),
        "median_engagement",
    )
