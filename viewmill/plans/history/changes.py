"""Change detection across the dimension table's daily snapshots.

The dimension has one row per media item and date, so the size of a per-media window is bounded
by the number of dates. Rows with a null id identify no media item and are excluded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmill.operators.ranking import ascending, descending, first_per_key
from viewmill.operators.readings import media_date_window
from viewmill.operators.snapshots import drop_null_media_ids
from viewmill.schemas import DATE_COLUMN

VERSIONED_COLUMNS = ("title", "status", "archived", "project_id", "duration_seconds")
TRACKED_COLUMNS = (
    "title",
    "description",
    "duration_seconds",
    "media_type",
    "status",
    "archived",
    "project_id",
    "project_name",
)
PENDING_STATUSES = ("queued", "processing")


def differs_from_previous(column: str) -> Column:
    """Check whether a value differs from the media item's previous row, using a null-safe comparison."""
    return ~F.col(column).eqNullSafe(F.lag(column).over(media_date_window(DATE_COLUMN)))


def versions(dim: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per media item and run of snapshots with unchanged versioned columns.

    ``valid_to`` is exclusive, and null for a media item's latest version.
    """
    window = media_date_window(DATE_COLUMN)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_df = drop_null_media_ids(dim).withColumns(
        {
            "row_no": F.row_number().over(window),
            "rows": F.count("*").over(unbounded_window),
            "edited": F.greatest(
                *(differs_from_previous(name) for name in VERSIONED_COLUMNS)
            ),
        }
    )
    next_start = F.coalesce(F.lead("row_no").over(window), F.col("rows") + 1)
    return numbered_df.filter((F.col("row_no") == 1) | F.col("edited")).select(
        "media_id",
        F.row_number().over(window).alias("version_no"),
        *VERSIONED_COLUMNS,
        F.col(DATE_COLUMN).alias("valid_from"),
        F.lead(DATE_COLUMN).over(window).alias("valid_to"),
        (next_start - F.col("row_no")).alias("snapshots"),
    )


def _get_adjacent_dates(dim: DataFrame) -> DataFrame:
    window = Window.orderBy(DATE_COLUMN)
    return (
        dim.select(DATE_COLUMN)
        .distinct()
        .select(
            DATE_COLUMN,
            F.lag(DATE_COLUMN).over(window).alias("date_before"),
            F.lead(DATE_COLUMN).over(window).alias("date_after"),
        )
    )


def build_change_feed(dim: DataFrame) -> DataFrame:
    """Build a feed of media added, removed, returned or changed between consecutive snapshots."""
    window = media_date_window(DATE_COLUMN)
    changed_fields = F.concat_ws(
        ",", *(F.when(differs_from_previous(name), name) for name in TRACKED_COLUMNS)
    )
    # Descriptions dominate the table's size, and a hash of the full text is enough to detect changes.
    hashed_df = drop_null_media_ids(dim).withColumn(
        "description", F.unhex(F.sha2("description", 256))
    )
    comparison_df = hashed_df.select(
        "media_id",
        DATE_COLUMN,
        F.lag(DATE_COLUMN).over(window).alias("seen_before"),
        F.lead(DATE_COLUMN).over(window).alias("seen_after"),
        changed_fields.alias("differing"),
    )
    # The date lookup has at most one row per day, so it is small enough to broadcast.
    joined_df = comparison_df.join(F.broadcast(_get_adjacent_dates(dim)), DATE_COLUMN)

    def build_event(
        date_column: str, previous_date_column: str, change_type: Column, fields: Column
    ) -> Column:
        return F.struct(
            F.col(date_column).alias(DATE_COLUMN),
            F.col(previous_date_column).alias("previous_date"),
            change_type.alias("change_type"),
            fields.alias("changed_fields"),
        )

    last_seen_date = F.col("seen_before")
    is_changed = (last_seen_date == F.col("date_before")) & (F.col("differing") != "")
    upsert_type = (
        F.when(last_seen_date.isNull(), "added")
        .when(last_seen_date != F.col("date_before"), "returned")
        .when(is_changed, "changed")
    )
    removal_type = F.when(
        ~F.col("seen_after").eqNullSafe(F.col("date_after")), "removed"
    )
    events = F.array(
        build_event(
            DATE_COLUMN,
            "date_before",
            upsert_type,
            F.when(is_changed, F.col("differing")),
        ),
        build_event(
            "date_after", DATE_COLUMN, removal_type, F.lit(None).cast("string")
        ),
    )
    return (
        joined_df.select("media_id", F.inline(events))
        .dropna(subset=["previous_date", "change_type"])
        .select(
            DATE_COLUMN, "media_id", "previous_date", "change_type", "changed_fields"
        )
    )


def build_project_name_history(dim: DataFrame) -> DataFrame:
    """Return one row per project and run of snapshots with the same name; ``valid_to`` is exclusive.

    A project can be renamed during a daily pull, so its name for a date is the most frequent
    one among its media. Ties go to the name that sorts first.
    """
    named_df = dim.dropna(subset=["project_id", "project_name"])
    name_counts_df = named_df.groupBy("project_id", DATE_COLUMN, "project_name").agg(
        F.count("*").alias("media")
    )
    daily_names_df = first_per_key(
        name_counts_df,
        ["project_id", DATE_COLUMN],
        [*descending("media"), *ascending("project_name")],
    )
    window = Window.partitionBy("project_id").orderBy(DATE_COLUMN)
    lagged_df = daily_names_df.withColumn(
        "previous_name", F.lag("project_name").over(window)
    )
    return lagged_df.filter(
        ~F.col("project_name").eqNullSafe(F.col("previous_name"))
    ).select(
        "project_id",
        F.row_number().over(window).alias("name_no"),
        "project_name",
        "previous_name",
        F.col(DATE_COLUMN).alias("valid_from"),
        F.lead(DATE_COLUMN).over(window).alias("valid_to"),
    )


def find_pending_periods(dim: DataFrame) -> DataFrame:
    """Return each contiguous period in which a media item was queued or processing, with its outcome."""
    window = media_date_window(DATE_COLUMN)
    is_pending = F.col("status").isin(*PENDING_STATUSES)
    status_df = dim.dropna(subset=["media_id", "status"]).select(
        "media_id",
        F.col(DATE_COLUMN).cast("date").alias("day"),
        is_pending.alias("waiting"),
        F.count_if(~is_pending).over(window).alias("spell"),
        F.lead(F.struct(DATE_COLUMN, "status")).over(window).alias("next"),
    )
    periods_df = (
        status_df.filter("waiting")
        .groupBy("media_id", "spell")
        .agg(
            F.min("day").alias("first"),
            F.max("day").alias("last"),
            F.count("*").alias("snapshots"),
            F.max_by("next", "day").alias("next"),
        )
    )
    end_date = F.col("next")[DATE_COLUMN]
    return periods_df.select(
        "media_id",
        F.col("first").cast("string").alias("start_date"),
        F.col("last").cast("string").alias("last_waiting_date"),
        "snapshots",
        end_date.alias("end_date"),
        F.col("next.status").alias("outcome"),
        F.datediff(F.coalesce(end_date.cast("date"), "last"), "first").alias(
            "days_waited"
        ),
    )
