"""Snapshot filters and per-snapshot joins for the curated dimension and fact tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.functions.times import add_days
from viewmill.operators.ranking import descending, first_per_key
from viewmill.schemas import DATE_COLUMN, MEASURES, SNAPSHOT_KEY

# Dashboard date ranges and their lengths in days, including the end date.
DATE_RANGES = {"Last 7 days": 7, "Last 30 days": 30, "All time": None}


def latest_date(df: DataFrame) -> str | None:
    """Return the latest date in the table, or None if it is empty."""
    return df.agg(F.max(DATE_COLUMN)).first()[0]


def latest_common_date(dim: DataFrame, fact: DataFrame) -> str | None:
    """Return the latest date present in both tables; a date in only one is still being written.

    The date is collected to the driver so that subsequent scans can prune all other dates.
    """
    tagged_dates = dim.select(DATE_COLUMN, F.lit(1).alias("side")).union(
        fact.select(DATE_COLUMN, F.lit(2))
    )
    common_dates = (
        tagged_dates.groupBy(DATE_COLUMN)
        .agg(F.bit_or("side").alias("sides"))
        .filter(F.col("sides") == 3)
    )
    latest = common_dates.orderBy(F.desc(DATE_COLUMN)).first()
    return latest[DATE_COLUMN] if latest else None


def filter_snapshot(df: DataFrame, date: str | None) -> DataFrame:
    """Filter to a single snapshot date. The result is empty if ``date`` is None."""
    return df.filter(F.col(DATE_COLUMN) == F.lit(date))


def in_date_range(date: Column, days: int | None, as_of: str | None) -> Column:
    """Check whether a date is in the ``days`` calendar days ending on ``as_of``; ``days=None`` means all time."""
    if days is None or as_of is None:
        return date <= F.lit(as_of)
    return date.between(add_days(as_of, 1 - days), as_of)


def filter_date_range(df: DataFrame, days: int | None, as_of: str | None) -> DataFrame:
    """Filter to snapshots in the ``days`` calendar days ending on ``as_of``; ``days=None`` means all time."""
    return df.filter(in_date_range(F.col(DATE_COLUMN), days, as_of))


def explode_date_ranges(date: Column, as_of: str | None) -> Column:
    """Explode a date into the names of the dashboard date ranges that contain it."""
    range_names = [
        F.when(in_date_range(date, days, as_of), name)
        for name, days in DATE_RANGES.items()
    ]
    return F.explode(F.array_compact(F.array(*range_names)))


def drop_null_media_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null media id."""
    return df.filter(F.col("media_id").isNotNull())


def get_latest_attributes(dim: DataFrame) -> DataFrame:
    """Return the latest dimension row for each media, including media missing from later snapshots."""
    return first_per_key(
        drop_null_media_ids(dim), ["media_id"], descending(DATE_COLUMN)
    )


def media_engagement(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Join each fact row to its media's attributes for the same date, dropping null and unmatched ids."""
    return fact.join(dim.drop("load_timestamp"), SNAPSHOT_KEY)


def deduplicate_measures(fact: DataFrame) -> DataFrame:
    """Deduplicate facts by date and media, taking the maximum of each measure."""
    return (
        drop_null_media_ids(fact)
        .groupBy(*SNAPSHOT_KEY)
        .agg(*(F.max(name).alias(name) for name in MEASURES))
    )


def join_media_measures(
    dim: DataFrame, fact: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join attributes and measures into one row per date and media; 'left' keeps media without facts.

    Both sides have one row per key, so the join cannot be skewed.
    """
    return drop_null_media_ids(dim).join(deduplicate_measures(fact), SNAPSHOT_KEY, how)
