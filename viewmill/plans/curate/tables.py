"""Transformations that build the curated dimension and fact tables. Values are not trimmed, scaled or filtered."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.operators.envelopes import last_write
from viewmill.schemas import DATE_COLUMN, SNAPSHOT_KEY, WRITE_ORDER_COLUMN
from viewmill.sources.added_columns import AddedColumn, get_field_type

# Mappings from curated column name to source envelope field.
DIM_FIELDS = {
    "media_id": "media_id",
    "title": "name",
    "hashed_id": "media_info.hashed_id",
    "description": "media_info.description",
    "created_at": "media_info.created",
    "updated_at": "media_info.updated",
    "duration_seconds": "media_info.duration",
    "media_type": "media_info.type",
    "status": "media_info.status",
    "archived": "media_info.archived",
    "project_id": "media_info.project.id",
    "project_name": "media_info.project.name",
}
FACT_FIELDS = {
    "media_id": "media_id",
    "media_name": "name",
    "page_loads": "stats.load_count",
    "plays": "stats.play_count",
    "play_rate": "stats.play_rate",
    "hours_watched": "stats.hours_watched",
    "engagement_pct": "stats.engagement",
    "unique_visitors": "stats.visitors",
}


def with_audit_columns(df: DataFrame, now: datetime) -> DataFrame:
    """Append the job's ``load_timestamp`` and move ``execution_date`` to the last column."""
    data_columns = [name for name in df.columns if name != DATE_COLUMN]
    return df.select(*data_columns, F.lit(now).alias("load_timestamp"), DATE_COLUMN)


def _flatten(
    envelopes: DataFrame,
    field_mapping: dict[str, str],
    now: datetime,
    *extra_columns: Column
) -> DataFrame:
    columns = [F.col(source).alias(name) for name, source in field_mapping.items()]
    return with_audit_columns(
        envelopes.select(*columns, *extra_columns, DATE_COLUMN), now
    )


def dedup_media(envelopes: DataFrame, tiebreakers: Sequence[str]) -> DataFrame:
    """Return the latest envelope per date and media ID. Null IDs are treated as equal."""
    return last_write(envelopes, tiebreakers)


def dim_media(envelopes: DataFrame, now: datetime, *extra_columns: Column) -> DataFrame:
    """Build one dimension row per envelope, with any ``extra_columns``. Envelopes should be unique per date and media."""
    return _flatten(envelopes, DIM_FIELDS, now, *extra_columns)


def fact_engagement(
    envelopes: DataFrame, now: datetime, *extra_columns: Column
) -> DataFrame:
    """Build one fact row per envelope. Measures are cumulative and are passed through unchanged."""
    return _flatten(envelopes, FACT_FIELDS, now, *extra_columns)


def get_added_columns(
    envelopes: DataFrame, added_columns: Sequence[AddedColumn]
) -> list[Column]:
    """Return expressions for the added columns whose source fields exist in the envelope schema."""
    available_columns = (
        column
        for column in added_columns
        if get_field_type(envelopes.schema, column.path)
    )
    return [
        reduce(Column.getField, column.path[1:], F.col(column.path[0])).alias(
            column.name
        )
        for column in available_columns
    ]


def write_order(tiebreakers: Sequence[str]) -> Column:
    """Build the ordering key that is stored with each row for comparison with later writes."""
    return F.struct("ingestion_timestamp", F.array(*tiebreakers).alias("ties")).alias(
        WRITE_ORDER_COLUMN
    )


def facts_with_dimension(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Join fact rows to the dimension on date and media ID, using null-safe equality."""
    join_condition = [fact[key].eqNullSafe(dim[key]) for key in SNAPSHOT_KEY]
    attributes = [name for name in DIM_FIELDS if name != "media_id"]
    measures = [name for name in FACT_FIELDS if name != "media_id"]
    return fact.join(dim, join_condition).select(
        fact[DATE_COLUMN], fact["media_id"], *attributes, *measures
    )
