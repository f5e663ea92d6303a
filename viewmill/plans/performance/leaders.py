"""Top-N rankings over deduplicated facts, so each media item is counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.operators.distribution import exact_quantiles
from viewmill.operators.ranking import (
    POSITION,
    ascending,
    descending,
    top,
    top_with_total,
)
from viewmill.operators.snapshots import join_media_measures
from viewmill.schemas import DATE_COLUMN
from viewmill.sources.scratch import materialise


def most_watched(dim: DataFrame, fact: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` media in one snapshot by hours watched, with their share of total hours."""
    output_cols = ["media_id", "title", "project_name", "plays", "hours_watched"]
    watched = (
        join_media_measures(dim, fact)
        .dropna(subset="hours_watched")
        .select(DATE_COLUMN, *output_cols)
    )
    order = [*descending("hours_watched"), *ascending("media_id")]
    hours = F.col("hours_watched")
    plays = F.col("plays")
    return top_with_total(
        watched, [DATE_COLUMN], order, n, "hours_watched", spread_by="media_id"
    ).select(
        POSITION,
        *output_cols,
        F.when(plays > 0, 60 * hours / plays).alias("minutes_per_play"),
        F.try_divide(hours, F.col("group_total")).alias("share_of_hours"),
    )


def rank_by_smoothed_engagement(
    dim: DataFrame, fact: DataFrame, n: int = 15
) -> DataFrame:
    """Return the top ``n`` media in one snapshot by Bayesian average engagement.

    The prior is the library's mean engagement, with the median play count as its weight, so
    a single high-engagement play cannot top the ranking.
    """
    plays = F.col("plays")
    engagement = F.col("engagement_pct")
    output_cols = ["media_id", "title", "plays", "engagement_pct"]
    played = materialise(
        join_media_measures(dim, fact)
        .filter((plays > 0) & engagement.between(0, 1))
        .select(DATE_COLUMN, *output_cols)
    )
    stats = exact_quantiles(
        played, [DATE_COLUMN], "plays", {"median": 0.5}, {"engagement": engagement}
    ).first()
    prior_weight, prior_mean = (
        (stats["median"], stats["engagement"] / stats["n"]) if stats else (0.0, 0.0)
    )
    scored = played.withColumn(
        "score",
        (plays * engagement + prior_weight * prior_mean) / (plays + prior_weight),
    )
    return top(scored, [*descending("score"), *ascending("media_id")], n).select(
        POSITION, *output_cols, "score"
    )


def project_leaders(dim: DataFrame, fact: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` media by plays per project and date, with their share of the project's plays."""
    group_cols = ["project_id", DATE_COLUMN]
    output_cols = ["media_id", "title", "plays"]
    played = join_media_measures(
        dim.dropna(subset="project_id"), fact.filter(F.col("plays") > 0)
    )
    order = [*descending("plays"), *ascending("media_id")]
    leaders = top_with_total(
        played.select(*group_cols, *output_cols),
        group_cols,
        order,
        n,
        "plays",
        spread_by="media_id",
    )
    return leaders.select(
        DATE_COLUMN,
        "project_id",
        POSITION,
        *output_cols,
        (F.col("plays") / F.col("group_total")).alias("share_of_project"),
    )
