"""Per-media time series of cumulative play counts.

A *reading* is a media's maximum play count on a date. Its *gain* is the delta from the previous
reading, regardless of the gap, clamped at 0. A *daily gain* is a gain over exactly one day.

Duplicate fact rows are pre-aggregated before the shuffle, so each series has at most one row per
calendar day and window partitions stay small no matter how often a media was written.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from viewmill.functions.numbers import non_negative_delta
from viewmill.operators.snapshots import deduplicate_measures
from viewmill.schemas import DATE_COLUMN

DAY = "day"


def media_date_window(order_by: Column | str = DAY) -> WindowSpec:
    """Return a window partitioned by media and ordered by date."""
    return Window.partitionBy("media_id").orderBy(order_by)


def with_day(df: DataFrame) -> DataFrame:
    """Add ``day``, the execution date cast to a date type, for date arithmetic."""
    return df.withColumn(DAY, F.col(DATE_COLUMN).cast("date"))


def get_readings(fact: DataFrame) -> DataFrame:
    """Aggregate facts with non-null plays per media and date, with ``day`` and each measure's maximum."""
    return with_day(deduplicate_measures(fact.filter(F.col("plays").isNotNull())))


def with_gains(readings: DataFrame) -> DataFrame:
    """Add ``gain`` and ``days_covered``; both are null for a media's first reading."""
    window = media_date_window()
    return readings.withColumns(
        {
            "days_covered": F.datediff(DAY, F.lag(DAY).over(window)),
            "gain": non_negative_delta(F.lag("plays").over(window), F.col("plays")),
        }
    )


def gains(fact: DataFrame) -> DataFrame:
    """Return the readings with a non-null gain."""
    return with_gains(get_readings(fact)).filter(F.col("gain").isNotNull())


def get_daily_gains(fact: DataFrame) -> DataFrame:
    """Return the readings whose gain covers exactly one calendar day."""
    return with_gains(get_readings(fact)).filter(F.col("days_covered") == 1)
