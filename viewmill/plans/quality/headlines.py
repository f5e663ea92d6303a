"""Checks for three data issues that distort the dashboard's headline metrics even when every job succeeds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmill.functions.numbers import total
from viewmill.functions.times import parse_date_prefix
from viewmill.operators.envelopes import last_write
from viewmill.operators.readings import DAY, media_date_window, get_readings, with_day
from viewmill.operators.snapshots import drop_null_media_ids, join_media_measures
from viewmill.schemas import DATE_COLUMN

# Maximum difference between reported engagement and that implied by hours watched, as a fraction of duration.
ENGAGEMENT_TOLERANCE = 0.05


def compute_stats_coverage(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Count catalogued media with and without a play count per date, and estimate the missing plays.

    A failed lookup drops a media item's plays from that day's total. ``missing_plays`` sums the
    last known play counts of the unmeasured media.
    """
    dim_keys = with_day(drop_null_media_ids(dim)).select("media_id", DAY)
    timeline = dim_keys.unionByName(
        get_readings(fact).select("media_id", DAY, "plays"), allowMissingColumns=True
    )
    # Sort each reading before the same day's dimension row so that the forward fill includes it.
    fill_window = (
        media_date_window()
        .orderBy(DAY, F.asc_nulls_last("plays"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_reading = F.col("plays").isNotNull()
    forward_filled = timeline.withColumns(
        {
            "read_on": F.max(F.when(is_reading, F.col(DAY))).over(fill_window),
            "last_plays": F.last("plays", ignorenulls=True).over(fill_window),
        }
    ).filter(~is_reading)
    is_measured = F.col("read_on") == F.col(DAY)
    is_stale = F.col("read_on") < F.col(DAY)
    return forward_filled.groupBy(F.col(DAY).cast("string").alias(DATE_COLUMN)).agg(
        F.count("*").alias("media"),
        F.count_if(is_measured).alias("measured"),
        F.count_if(is_stale).alias("stale"),
        F.count_if(F.col("read_on").isNull()).alias("never_measured"),
        total(F.when(is_measured, F.col("last_plays"))).alias("measured_plays"),
        total(F.when(is_stale, F.col("last_plays"))).alias("missing_plays"),
    )


def classify_engagement_scales(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Count media per date whose engagement is reported as a fraction, a percentage or neither.

    The scale is inferred from the engagement implied by hours, plays and duration. A few percentages
    among fractions can distort the mean, so both the reported and rescaled means are returned.
    """
    reported = F.col("engagement_pct")
    plays = F.col("plays")
    duration = F.col("duration_seconds")
    implied = F.when(
        (plays > 0) & (duration > 0), F.col("hours_watched") * 3600 / (plays * duration)
    )

    def is_within_tolerance(fraction: Column) -> Column:
        return F.abs(fraction - implied) <= ENGAGEMENT_TOLERANCE

    scale = (
        F.when(implied.isNull(), "unchecked")
        .when(is_within_tolerance(reported), "fraction")
        .when(is_within_tolerance(reported / 100), "percent")
        .otherwise("inconsistent")
    )
    classified = (
        join_media_measures(dim, fact)
        .filter(reported.isNotNull())
        .withColumn("scale", scale)
    )
    scale_labels = ("fraction", "percent", "inconsistent", "unchecked")
    return classified.groupBy(DATE_COLUMN).agg(
        *(F.count_if(F.col("scale") == label).alias(label) for label in scale_labels),
        F.avg(reported).alias("avg_as_stated"),
        F.avg(
            F.when(F.col("scale") == "percent", reported / 100).otherwise(reported)
        ).alias("avg_rescaled"),
    )


def audit_backfills(
    envelopes: DataFrame, fact: DataFrame, grace_days: int = 1
) -> DataFrame:
    """Measure how much curation would overstate plays for each date ingested more than ``grace_days`` late.

    The source only returns current totals, so a backfill stores them under a past date. If they
    exceed the media item's next curated reading, the time series shows a false spike followed by a drop.
    """
    lag_days = F.datediff(parse_date_prefix(F.col("ingestion_timestamp")), DAY)
    backfills = (
        with_day(last_write(drop_null_media_ids(envelopes)))
        .select(
            "media_id",
            DAY,
            lag_days.alias("lag_days"),
            F.col("stats.play_count").alias("pulled"),
        )
        .filter(F.col("lag_days") > grace_days)
    )
    timeline = backfills.unionByName(
        get_readings(fact).select("media_id", DAY, "plays"), allowMissingColumns=True
    )
    # Sort newest first, with each backfill ahead of the same-day reading it would replace, to exclude that reading.
    reverse_window = media_date_window().orderBy(
        F.desc(DAY), F.asc_nulls_first("plays")
    )
    next_plays = F.last("plays", ignorenulls=True).over(
        reverse_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    excess = F.col("excess")
    return (
        timeline.withColumn("excess", F.col("pulled") - next_plays)
        .filter(F.col("lag_days").isNotNull())
        .groupBy(F.col(DAY).cast("string").alias(DATE_COLUMN))
        .agg(
            F.count("*").alias("backfilled"),
            F.max("lag_days").alias("max_lag_days"),
            F.count(excess).alias("compared"),
            F.count_if(excess > 0).alias("inflated"),
            total(F.when(excess > 0, excess)).alias("excess_plays"),
        )
    )
