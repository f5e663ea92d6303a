"""Bridge analysis of the change in the dashboard's total plays between consecutive snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmill.functions.numbers import total
from viewmill.operators.readings import media_date_window, get_readings
from viewmill.schemas import DATE_COLUMN, SNAPSHOT_KEY
from viewmill.sources.scratch import materialise

REASONS = ("gained", "corrected", "first_seen", "returned", "unmeasured", "delisted")


def _bridge_entry(
    date_col: str, reason: Column, change: Column, media_id: Column
) -> Column:
    return F.struct(
        F.col(date_col).alias(DATE_COLUMN),
        reason.alias("reason"),
        media_id.alias("media_id"),
        change.alias("change"),
    )


def _build_bridge_entries(fact: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Sum play changes by date and ``reason``, with a negative entry per media item missing on the next date."""
    window = media_date_window()
    plays = F.col("plays")
    readings = get_readings(fact).join(
        daily_totals.select(DATE_COLUMN, "previous_date", "next_date"), DATE_COLUMN
    )
    readings = readings.withColumns(
        {
            "read_before": F.lag(DATE_COLUMN).over(window),
            "read_again": F.lead(DATE_COLUMN).over(window),
            "difference": plays - F.lag(plays).over(window),
        }
    )
    is_consecutive = F.col("read_before") == F.col("previous_date")
    reason = (
        F.when(
            is_consecutive,
            F.when(F.col("difference") > 0, "gained").otherwise("corrected"),
        )
        .when(F.col("read_before").isNull(), "first_seen")
        .otherwise("returned")
    )
    current_entry = _bridge_entry(
        DATE_COLUMN,
        reason,
        F.when(is_consecutive, F.col("difference")).otherwise(plays),
        F.lit(None),
    )
    is_missing_next = ~F.col("read_again").eqNullSafe(F.col("next_date"))
    reversal_entry = F.when(
        is_missing_next,
        _bridge_entry("next_date", F.lit(None), -plays, F.col("media_id")),
    )
    entries = readings.select(
        F.inline(F.array_compact(F.array(current_entry, reversal_entry)))
    )
    return entries.groupBy(*SNAPSHOT_KEY, "reason").agg(F.sum("change").alias("change"))


def build_plays_bridge(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Break down the change in total plays since the previous date by reason, for every date after the first.

    Media with readings on both dates count as ``gained`` or, for decreases, ``corrected``. Those with only the
    later reading are ``first_seen`` or ``returned``. Those with only the earlier one are ``unmeasured`` if still
    in the dimension table, otherwise ``delisted``. Duplicate and null IDs make up the ``unattributed`` residual.
    """
    date_window = Window.orderBy(DATE_COLUMN)
    daily_totals = materialise(
        fact.groupBy(DATE_COLUMN)
        .agg(total("plays").alias("total_plays"))
        .withColumns(
            {
                "previous_date": F.lag(DATE_COLUMN).over(date_window),
                "previous_total": F.lag("total_plays").over(date_window),
                "next_date": F.lead(DATE_COLUMN).over(date_window),
            }
        )
    )
    dim_keys = dim.select(*SNAPSHOT_KEY, F.lit("unmeasured").alias("if_missed"))
    reason = F.coalesce("reason", "if_missed", F.lit("delisted"))
    changes_by_reason = (
        _build_bridge_entries(fact, daily_totals)
        .join(dim_keys, SNAPSHOT_KEY, "left")
        .groupBy(DATE_COLUMN)
        .agg(
            *(
                total(F.when(reason == name, F.col("change"))).alias(name)
                for name in REASONS
            )
        )
    )
    bridge = (
        daily_totals.filter(F.col("previous_date").isNotNull())
        .join(changes_by_reason, DATE_COLUMN, "left")
        .fillna(0)
    )
    residual = (
        F.col("total_plays") - F.col("previous_total") - sum(map(F.col, REASONS))
    ).alias("unattributed")
    return bridge.select(
        DATE_COLUMN,
        "previous_date",
        "previous_total",
        *REASONS,
        residual,
        "total_plays"
    )
