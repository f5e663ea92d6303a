"""Library growth over time and detection of duplicate uploads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmill.functions.numbers import total, zero_if_null
from viewmill.functions.times import format_year_month, parse_utc_date
from viewmill.operators.components import connected_components
from viewmill.operators.skew import with_group_aggregates
from viewmill.operators.snapshots import get_latest_attributes
from viewmill.schemas import DATE_COLUMN
from viewmill.sources.scratch import materialise


def count_uploads_by_month(dim: DataFrame) -> DataFrame:
    """Count uploads per UTC month, with the cumulative library size. Unparseable timestamps go under a null month."""
    month = F.col("upload_month")
    per_month = (
        get_latest_attributes(dim)
        .groupBy(
            format_year_month(parse_utc_date(F.col("created_at"))).alias("upload_month")
        )
        .agg(
            F.count("*").alias("uploads"),
            F.count_if("archived").alias("archived_uploads"),
            (total("duration_seconds") / 3600).alias("content_hours"),
        )
    )
    running_total = F.sum("uploads").over(
        Window.partitionBy(month.isNull()).orderBy(month)
    )
    return per_month.withColumn(
        "library_size", F.when(month.isNotNull(), running_total)
    )


def _match_key(column: str) -> Column:
    """Hash a normalised text column into a match key, or return null if the text is null or blank."""
    text = F.nullif(F.lower(F.trim(column)), F.lit(""))
    return F.unhex(F.sha2(F.concat(F.lit(f"{column}:"), text), 256))


def build_reupload_edges(dim: DataFrame) -> DataFrame:
    """Build edges between media with the same duration and a matching title or description.

    Each media item is linked to the minimum id that shares its duration and match key, so a group
    of duplicates produces one edge per member rather than one per pair.
    """
    match_keys = F.array(_match_key("title"), _match_key("description")).alias(
        "likenesses"
    )
    hashed = dim.select("media_id", DATE_COLUMN, "duration_seconds", match_keys)
    with_duration = get_latest_attributes(hashed).filter(F.col("duration_seconds") > 0)
    media_keys = materialise(
        with_duration.select(
            "media_id", "duration_seconds", F.explode("likenesses").alias("trait")
        ).dropna()
    )
    linked = with_group_aggregates(
        media_keys,
        ["duration_seconds", "trait"],
        {"b": (F.min, F.col("media_id"))},
        "media_id",
    )
    return linked.select(F.col("media_id").alias("a"), "b")


def find_reupload_groups(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Return each media item that has a duplicate, with its group's minimum id, size and total plays."""
    members = connected_components(build_reupload_edges(dim)).withColumnRenamed(
        "node", "media_id"
    )
    latest_plays = (
        fact.dropna(subset=["media_id", "plays"])
        .groupBy("media_id")
        .agg(F.max(F.struct(DATE_COLUMN, "plays"))["plays"].alias("plays"))
    )
    member_plays = materialise(
        members.join(latest_plays, "media_id", "left").withColumn(
            "plays", zero_if_null("plays")
        )
    )
    aggregates = {
        "group_id": (F.min, F.col("media_id")),
        "group_size": (F.sum, F.lit(1)),
        "group_plays": (F.sum, F.col("plays")),
    }
    grouped = with_group_aggregates(member_plays, ["component"], aggregates, "media_id")
    return grouped.select("media_id", "group_id", "group_size", "plays", "group_plays")
