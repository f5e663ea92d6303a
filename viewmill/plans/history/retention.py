"""Retention policy that downsamples old snapshots to one per week."""

from collections.abc import Set
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.functions.times import add_days
from viewmill.schemas import DATE_COLUMN, DIM_TABLE, FACT_TABLE
from viewmill.sources.catalog import Catalog
from viewmill.sources.scratch import materialise
from viewmill.sources.warehouse import ALL_SNAPSHOTS


def find_expired_dates(
    dim_dates: Set[str], fact_dates: Set[str], retention_days: int = 30
) -> list[str]:
    """Return the dates before the last ``retention_days`` days, except each week's last complete date.

    A date is complete if it exists in both tables. A date that an interrupted run dropped from one table
    is no longer complete, so the next run expires it again and retains the same dates as before.
    """
    complete_dates = dim_dates & fact_dates
    if not complete_dates:
        return []
    cutoff = add_days(max(complete_dates), 1 - retention_days)
    old_dates = {day for day in dim_dates | fact_dates if day < cutoff}
    last_date_by_week = {
        date.fromisoformat(day).isocalendar()[:2]: day
        for day in sorted(old_dates & complete_dates)
    }
    return sorted(old_dates - set(last_date_by_week.values()))


def _row_counts(catalog: Catalog, suffix: str) -> DataFrame:
    dim = catalog.scan(DIM_TABLE, ALL_SNAPSHOTS)
    fact = catalog.scan(FACT_TABLE, ALL_SNAPSHOTS)
    combined_df = dim.select(DATE_COLUMN, F.lit(True).alias("in_dim")).union(
        fact.select(DATE_COLUMN, F.lit(False))
    )
    return combined_df.groupBy(DATE_COLUMN).agg(
        F.count_if("in_dim").alias(f"dim_{suffix}"),
        F.count_if(~F.col("in_dim")).alias(f"fact_{suffix}"),
    )


def apply_retention(catalog: Catalog, retention_days: int = 30) -> DataFrame:
    """Drop expired dates from both tables and return before and after row counts per date.

    Whole partitions are dropped, so files for other dates are not rewritten. In scratch copies the expired
    files are deleted; a published warehouse only hides them and leaves cleanup to its storage layer.
    """
    before_df = materialise(_row_counts(catalog, "before"))
    expired_dates = find_expired_dates(
        catalog.dates(DIM_TABLE), catalog.dates(FACT_TABLE), retention_days
    )
    catalog.drop(expired_dates)
    report_df = before_df.join(
        _row_counts(catalog, "after"), DATE_COLUMN, "left"
    ).fillna(0)
    return report_df.select(
        DATE_COLUMN,
        (~F.col(DATE_COLUMN).isin(expired_dates)).alias("kept"),
        *report_df.columns[1:],
    )
