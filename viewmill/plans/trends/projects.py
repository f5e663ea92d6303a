"""Daily viewing metrics per project."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewmill.functions.numbers import non_negative_delta, zero_if_null
from viewmill.operators.readings import (
    DAY,
    gains,
    media_date_window,
    get_readings,
    with_day,
)
from viewmill.operators.snapshots import explode_date_ranges, drop_null_media_ids
from viewmill.schemas import DATE_COLUMN, SNAPSHOT_KEY
from viewmill.sources.partitioned import PartitionedTable

# 2**14 HyperLogLog registers give a distinct count error of about 0.8%, a sixth of the promised 5% bound.
_SKETCH_BITS = 14
ACTIVITY_SUMMARY_SCHEMA = (
    "project_id bigint, active_days bigint, media_sketch binary, execution_date string"
)


def gains_by_project(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Attribute each gain to the project in its media's latest dimension row on or before that day.

    This as-of join unions dimension rows and readings and orders them by day per media, with
    dimension rows first on ties. One window then finds both the project and the previous reading.
    """
    assignments_df = with_day(drop_null_media_ids(dim)).select(
        "media_id", DAY, F.struct("project_id").alias("filing")
    )
    timeline_df = assignments_df.unionByName(
        get_readings(fact).select("media_id", DAY, "plays"), allowMissingColumns=True
    )
    preceding_window = (
        media_date_window()
        .orderBy(DAY, F.asc_nulls_first("plays"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    project_id = F.last("filing", ignorenulls=True).over(preceding_window)["project_id"]
    gain = non_negative_delta(
        F.last("plays", ignorenulls=True).over(preceding_window), F.col("plays")
    )
    return timeline_df.select(
        project_id.alias("project_id"), DAY, gain.alias("gain")
    ).dropna(subset="gain")


def daily_trend(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Compute new plays per project and day, with rolling 7-day totals and week-over-week growth."""
    daily_plays_df = (
        gains_by_project(dim, fact)
        .groupBy("project_id", DAY)
        .agg(F.sum("gain").alias("new_plays"))
    )
    project_window = Window.partitionBy("project_id").orderBy(F.unix_date(DAY))
    last_7_days = F.col("last_7_days")
    previous_7_days = F.col("previous_7_days")
    return daily_plays_df.select(
        "project_id",
        F.col(DAY).cast("string").alias(DATE_COLUMN),
        "new_plays",
        F.sum("new_plays")
        .over(project_window.rangeBetween(-6, 0))
        .alias("last_7_days"),
        zero_if_null(
            F.sum("new_plays").over(project_window.rangeBetween(-13, -7))
        ).alias("previous_7_days"),
    ).withColumn("growth", F.try_divide(last_7_days - previous_7_days, previous_7_days))


def write_activity_summary(dim: DataFrame, fact: DataFrame, root: str) -> DataFrame:
    """Write and return a count and an HLL sketch of the media that gained plays, per date and project."""
    active_df = (
        gains(fact)
        .filter(F.col("gain") > 0)
        .join(dim.select(*SNAPSHOT_KEY, "project_id"), SNAPSHOT_KEY)
    )
    summary_table = PartitionedTable(dim.sparkSession, root, ACTIVITY_SUMMARY_SCHEMA)
    summary_table.replace(
        active_df.groupBy(DATE_COLUMN, "project_id").agg(
            F.count("*").alias("active_days"),
            F.hll_sketch_agg("media_id", _SKETCH_BITS).alias("media_sketch"),
        )
    )
    return summary_table.read()


def active_media(summaries: DataFrame, as_of: str | None) -> DataFrame:
    """Merge the HLL sketches to estimate distinct active media for each date range, per project and overall."""
    exploded_df = summaries.withColumn(
        "date_range", explode_date_ranges(F.col(DATE_COLUMN), as_of)
    )
    return (
        exploded_df.groupingSets(
            [["date_range", "project_id"], ["date_range"]], "date_range", "project_id"
        )
        .agg(
            F.when(F.grouping("project_id") == 1, "all")
            .otherwise("project")
            .alias("scope"),
            F.sum("active_days").alias("active_days"),
            F.hll_sketch_estimate(F.hll_union_agg("media_sketch")).alias(
                "active_media"
            ),
        )
        .select("date_range", "scope", "project_id", "active_days", "active_media")
    )
