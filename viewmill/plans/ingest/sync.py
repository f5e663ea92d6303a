"""Detect drift between the lake and the host's catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.functions.payloads import decode
from viewmill.operators.listings import key_responses_by_media, success_json_object
from viewmill.operators.ranking import descending, first_per_key
from viewmill.operators.snapshots import drop_null_media_ids
from viewmill.schemas import DATE_COLUMN, MEDIA_INFO_TYPE, STATS_TYPE
from viewmill.sources.export import parse_export_media, extract_export_responses
from viewmill.sources.scratch import materialise

_COMPARED_COLUMNS = ("title", "status", "archived", "project_id")


def _attributes(media_info: Column) -> Column:
    top_level_fields = (
        media_info[name].alias(name) for name in ("status", "archived", "hashed_id")
    )
    return F.struct(
        F.col("name").alias("title"),
        *top_level_fields,
        media_info["project"]["id"].alias("project_id")
    )


def _stored(writes: DataFrame) -> DataFrame:
    """Return each media item's latest date, attributes and non-null play count. The count may be from an older write."""
    order_columns = (DATE_COLUMN, "ingestion_timestamp", "write_id")
    plays = F.col("stats.play_count")
    latest = F.max(
        F.struct(*order_columns, _attributes(F.col("media_info")).alias("stored"))
    )
    latest_plays = F.max(F.when(plays.isNotNull(), F.struct(*order_columns, plays)))[
        "play_count"
    ].alias("stored_plays")
    per_media = drop_null_media_ids(writes).groupBy("media_id")
    return per_media.agg(
        latest[DATE_COLUMN].alias("last_ingested"),
        latest["stored"].alias("stored"),
        latest_plays,
    )


def build_sync_report(entries: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the sync ``state`` of every media item in the export or the raw writes.

    ``not_ingested``: only on the host. ``edited``: the ``changed_fields`` differ. ``in_step``: compared fields match.
    ``delisted``: only in the lake, so it may be due for erasure. ``id_lost``: unmatched by id, but its hashed id
    matches an export entry with no valid id, so it is still on the host. ``plays_behind`` is the host's play
    count minus the lake's.
    """
    attributes = _attributes(decode(F.col("media_info"), MEDIA_INFO_TYPE)).alias(
        "listed"
    )
    media = materialise(
        parse_export_media(entries)
        .filter("accepted")
        .select("page_no", "entry_id", "media_id", attributes)
    )
    listings = first_per_key(
        drop_null_media_ids(media), ["media_id"], descending("page_no", "entry_id")
    )
    plays = key_responses_by_media(extract_export_responses(entries, 0)).select(
        "media_id",
        decode(success_json_object(), STATS_TYPE)["play_count"].alias("listed_plays"),
    )
    joined = materialise(
        listings.join(plays, "media_id", "left").join(
            _stored(writes), "media_id", "full"
        )
    )

    on_host = F.col("listed").isNotNull()
    in_lake = F.col("stored").isNotNull()
    hashed_id = F.col("listed.hashed_id")
    fallback_keys = (
        media.filter(F.col("media_id").isNull() & (hashed_id != ""))
        .select(hashed_id.alias("trace"))
        .distinct()
    )
    lake_only = joined.filter(~on_host).join(
        fallback_keys, F.col("stored.hashed_id") == F.col("trace"), "left"
    )
    differences = (
        F.when(~F.col("listed")[name].eqNullSafe(F.col("stored")[name]), name)
        for name in _COMPARED_COLUMNS
    )
    changed_fields = F.when(
        on_host & in_lake, F.nullif(F.concat_ws(",", *differences), F.lit(""))
    )
    state = (
        F.when(~in_lake, "not_ingested")
        .when(F.col("trace").isNotNull(), "id_lost")
        .when(~on_host, "delisted")
        .when(changed_fields.isNotNull(), "edited")
        .otherwise("in_step")
    )
    return (
        joined.filter(on_host)
        .unionByName(lake_only, allowMissingColumns=True)
        .select(
            "media_id",
            state.alias("state"),
            changed_fields.alias("changed_fields"),
            "last_ingested",
            F.try_subtract("listed_plays", "stored_plays").alias("plays_behind"),
        )
    )
