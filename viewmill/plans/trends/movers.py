"""Trending media, rank changes and dormant media."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.functions.times import add_days
from viewmill.operators.distribution import with_ranks
from viewmill.operators.ranking import POSITION, ascending, descending, top_per_group
from viewmill.operators.readings import DAY, gains, get_readings, with_gains
from viewmill.operators.snapshots import (
    DATE_RANGES,
    filter_date_range,
    in_date_range,
    filter_snapshot,
)
from viewmill.schemas import DATE_COLUMN
from viewmill.sources.partitioned import partition_values


def find_trending_media(
    dim: DataFrame, fact: DataFrame, end_date: str | None, n: int = 20
) -> DataFrame:
    """Return the top ``n`` media by plays gained for each date range ending at the ``end_date`` snapshot."""
    gain_aggs = [
        F.sum(
            F.when(in_date_range(F.col(DATE_COLUMN), days, end_date), F.col("gain"))
        ).alias(name)
        for name, days in DATE_RANGES.items()
    ]
    per_media_df = (
        gains(filter_date_range(fact, None, end_date))
        .groupBy("media_id")
        .agg(*gain_aggs)
    )
    media_cols = ["media_id", "title", "project_id"]
    candidates_df = (
        per_media_df.join(
            filter_snapshot(dim, end_date).select(media_cols), "media_id", "left"
        )
        .unpivot(media_cols, list(DATE_RANGES), "date_range", "plays_gained")
        .filter(F.col("plays_gained") > 0)
    )
    sort_order = [*descending("plays_gained"), *ascending("media_id")]
    return top_per_group(candidates_df, ["date_range"], sort_order, n).select(
        "date_range", POSITION, *media_cols, "plays_gained"
    )


def rank_changes(fact: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Compare each media's rank by plays on the latest date and on the last date at least ``lookback_days`` earlier."""
    dates = partition_values(fact)
    latest_date = max(dates, default=None)
    earlier_date = max(
        (date for date in dates if date <= add_days(latest_date, -lookback_days)),
        default=None,
    )
    readings_df = get_readings(
        fact.filter(F.col(DATE_COLUMN).isin(latest_date, earlier_date))
    ).select(
        "media_id", (F.col(DATE_COLUMN) == F.lit(latest_date)).alias("now"), "plays"
    )
    is_latest = F.col("now")
    plays = F.col("plays")
    rank = F.col("above") + 1
    return (
        with_ranks(readings_df, ["now"], "plays", spread_by="media_id")
        .groupBy("media_id")
        .agg(
            F.max(F.when(is_latest, plays)).alias("plays"),
            F.max(F.when(is_latest, rank)).alias("current_rank"),
            F.max(F.when(~is_latest, plays)).alias("earlier_plays"),
            F.max(F.when(~is_latest, rank)).alias("earlier_rank"),
        )
        .filter(F.col("current_rank").isNotNull())
        .withColumn("climb", F.col("earlier_rank") - F.col("current_rank"))
    )


def find_dormant_media(
    dim: DataFrame, fact: DataFrame, end_date: str | None, lookback_days: int = 30
) -> DataFrame:
    """Find unarchived media with no new plays in the ``lookback_days`` up to ``end_date``.

    Only media with readings both before and during that window are included.
    """
    per_media_df = (
        with_gains(get_readings(filter_date_range(fact, None, end_date)))
        .groupBy("media_id")
        .agg(
            F.min(DAY).alias("first_day"),
            F.max(DAY).alias("last_day"),
            F.max_by("plays", DAY).alias("plays"),
            F.max(F.when(F.col("gain") > 0, F.col(DAY))).alias("last_gain"),
        )
    )
    idle_since = F.coalesce("last_gain", "first_day")
    idle_df = per_media_df.filter(
        in_date_range(F.col("last_day"), lookback_days, end_date)
        & ~in_date_range(idle_since, lookback_days, end_date)
    )
    unarchived_df = filter_snapshot(dim, end_date).filter(
        ~F.col("archived").eqNullSafe(True)
    )
    return idle_df.join(unarchived_df, "media_id").select(
        "media_id",
        "title",
        "project_id",
        "plays",
        F.col("last_gain").cast("string").alias("last_gain_date"),
        F.datediff(F.lit(end_date).cast("date"), idle_since).alias("idle_days"),
    )
