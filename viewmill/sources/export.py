"""Read a bulk export of the host's catalogue as a single-run ``Pull``.

An export has one row per media listing entry, together with its stats response. This allows a large
library to be ingested without one request per media item.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.functions.payloads import (
    field_or_unknown,
    is_json_object,
    json_integer,
    parse_json_value,
    get_variant_field,
)
from viewmill.functions.times import checked_date, utc_now
from viewmill.operators.distribution import with_running_totals
from viewmill.operators.evaluation import with_pushdown_barrier
from viewmill.schemas import MEDIA_PAGES_SCHEMA
from viewmill.sources.host import Pull, make_run_id, build_run_df
from viewmill.sources.partitioned import empty_df

_IDS_PER_BAND = 65536


def parse_export_media(export_df: DataFrame) -> DataFrame:
    """Parse ``media_id`` and ``name`` from each entry. ``media_info`` holds the raw text if it is a single JSON object."""
    media = F.col("media")
    media_info = F.col("media_info")
    return with_pushdown_barrier(
        export_df, "media_info", F.when(is_json_object(media), media)
    ).select(
        "page_no",
        "entry_id",
        media_info.isNotNull().alias("accepted"),
        json_integer(get_variant_field(parse_json_value(media_info), "id")).alias(
            "media_id"
        ),
        field_or_unknown(media_info, "name").alias("name"),
        media_info,
    )


def extract_export_responses(export_df: DataFrame, run_id: int) -> DataFrame:
    """Return the last stats response per media item in listing order. Exports have no ``fetched_at`` timestamp."""
    last_response = F.max(
        F.struct("page_no", "entry_id", "stats_status", "stats_body")
    ).alias("last")
    return (
        export_df.filter(F.col("media_ref").isNotNull())
        .groupBy("media_ref")
        .agg(last_response)
        .select(
            F.lit(run_id).cast("bigint").alias("run_id"),
            "media_ref",
            F.lit(None).cast("timestamp").alias("fetched_at"),
            F.col("last.stats_status").alias("http_status"),
            F.col("last.stats_body").alias("body"),
        )
    )


def _to_page_elements(export_df: DataFrame, run_id: int) -> DataFrame:
    """Convert export entries to elements of valid pages, without building the pages themselves.

    Positions within a large page are computed in ``entry_id`` ranges.
    """
    range_bucket = F.floor(F.col("entry_id") / _IDS_PER_BAND)
    parsed_df = parse_export_media(export_df).withColumn("entries", F.lit(1))
    return with_running_totals(
        parsed_df, ["page_no"], "entry_id", ["entries"], range_bucket
    ).select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.col("page_no").cast("int"),
        F.lit(True).alias("usable"),
        F.lit(None).cast("string").alias("cause"),
        F.lit(None).cast("int").alias("http_status"),
        (F.col("entries_before") + 1).cast("int").alias("position"),
        "accepted",
        "media_id",
        "name",
        "media_info",
    )


def build_export_pull(
    export_df: DataFrame, execution_date: str | None = None, now: datetime | None = None
) -> Pull:
    """Build a ``Pull`` from an export, with ``now`` as the run time and its date as the default execution date.

    Entries that are not JSON objects are skipped and reported, as in any listing. An empty export
    fails the run, so a missing file is not mistaken for an empty library.
    """
    spark = export_df.sparkSession
    now = now or utc_now()
    runs_df = build_run_df(
        spark, execution_date and checked_date(execution_date), now, now
    )
    run_id = make_run_id(now)
    responses_df = extract_export_responses(export_df, run_id)
    return Pull(
        runs_df,
        empty_df(spark, MEDIA_PAGES_SCHEMA),
        responses_df,
        live=True,
        elements=_to_page_elements(export_df, run_id),
    )
