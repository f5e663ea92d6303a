"""Cohort analysis of media by time since upload."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.functions.times import parse_date_prefix, format_year_month, week_start
from viewmill.operators.distribution import exact_quantiles
from viewmill.operators.readings import DAY, gains, get_readings
from viewmill.operators.snapshots import get_latest_attributes


def get_upload_dates(dim: DataFrame) -> DataFrame:
    """Return each media's type and ``uploaded`` date, parsed from ``created_at``. Drop rows without a valid date."""
    upload_date = parse_date_prefix(F.col("created_at")).alias("uploaded")
    return (
        get_latest_attributes(dim)
        .select("media_id", "media_type", upload_date)
        .dropna(subset="uploaded")
    )


def plays_by_age(dim: DataFrame, fact: DataFrame, max_age_days: int = 28) -> DataFrame:
    """Compute the mean and quartiles of cumulative plays by media type and days since upload."""
    with_age_df = (
        get_readings(fact)
        .join(get_upload_dates(dim), "media_id")
        .withColumn("age_days", F.datediff(DAY, "uploaded"))
    )
    in_range_df = with_age_df.filter(F.col("age_days").between(0, max_age_days))
    group_cols = ["media_type", "age_days"]
    quartiles = {"p25_plays": 0.25, "median_plays": 0.5, "p75_plays": 0.75}
    return exact_quantiles(
        in_range_df, group_cols, "plays", quartiles, {"summed": F.col("plays")}
    ).select(
        *group_cols,
        F.col("n").alias("videos"),
        (F.col("summed") / F.col("n")).alias("avg_plays"),
        *quartiles
    )


def weekly_retention(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Compute the count and share of observed media that gained plays, per upload month and calendar week."""
    weekly_gains_df = (
        gains(fact)
        .join(get_upload_dates(dim), "media_id")
        .groupBy("media_id", "uploaded", week_start(F.col(DAY)).alias("monday"))
        .agg(F.sum("gain").alias("gained"))
    )
    active_count = F.count_if(F.col("gained") > 0)
    observed_count = F.count("*")
    return weekly_gains_df.groupBy(
        format_year_month(F.col("uploaded")).alias("cohort"),
        F.col("monday").cast("string").alias("week_start"),
    ).agg(
        observed_count.alias("observed"),
        active_count.alias("active"),
        (active_count / observed_count).alias("active_share"),
        F.sum("gained").alias("new_plays"),
    )
