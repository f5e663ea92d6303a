"""Reports on raw host API responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.functions.payloads import (
    decode,
    field_or_unknown,
    is_object,
    parse_json_value,
    key_count,
)
from viewmill.operators.distribution import with_running_totals
from viewmill.operators.listings import (
    HTTP_OK,
    PAGE_KEY,
    RESPONSE_KEY,
    deduplicate_pages,
    page_elements,
    page_element_texts,
    success_body,
)
from viewmill.schemas import DATE_COLUMN
from viewmill.sources.host import run_date
from viewmill.sources.scratch import materialise

_PAGES_PER_BUCKET = 4096
_LISTED_FIELDS = "id bigint, type string, duration double, project struct<id: bigint>"


def _parse_media(element: Column, text: Column) -> Column:
    """Parse an element's fields, or return null if it is not a JSON object."""
    fields = F.struct(
        field_or_unknown(text, "name").alias("name"),
        decode(text, _LISTED_FIELDS).alias("info"),
    )
    return F.when(is_object(element), fields)


def parse_ordered_elements(pages: DataFrame) -> DataFrame:
    """Parse usable pages into one typed row per element, numbered from 1 within each run.

    Page offsets are computed before exploding, and in buckets of pages to handle very long runs.
    """
    elements = F.zip_with(page_elements(), page_element_texts(), _parse_media).alias(
        "elements"
    )
    parsed_pages = materialise(deduplicate_pages(pages).select(*PAGE_KEY, elements))
    pages_with_size = parsed_pages.filter(F.col("elements").isNotNull()).withColumn(
        "size", F.size("elements")
    )
    bucket = F.floor(F.col("page_no") / _PAGES_PER_BUCKET)
    return (
        with_running_totals(pages_with_size, ["run_id"], "page_no", ["size"], bucket)
        .select(
            *PAGE_KEY, "size_before", F.posexplode("elements").alias("index", "media")
        )
        .select(
            "run_id",
            (F.col("size_before") + F.col("index") + 1).alias("source_ordinal"),
            "page_no",
            F.col("media").isNotNull().alias("accepted"),
            F.col("media.info.id").alias("media_id"),
            "media.name",
            F.col("media.info.type").alias("media_type"),
            F.col("media.info.project.id").alias("project_id"),
            F.col("media.info.duration").alias("duration_seconds"),
        )
    )


def build_refetch_worklist(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """List media whose last lookup of the day returned no stats, with the failure reason."""
    has_stats = F.coalesce(
        key_count(parse_json_value(success_body())) > 0, F.lit(False)
    )
    attempts = (
        responses.filter(F.col("media_ref").rlike(r"\A[0-9]+\z"))
        .select(*RESPONSE_KEY, "http_status", has_stats.alias("good"))
        .distinct()
    )
    per_media = (
        attempts.join(runs.select("run_id", run_date().alias(DATE_COLUMN)), "run_id")
        .groupBy(DATE_COLUMN, "media_ref")
        .agg(
            F.count("*").alias("attempts"),
            F.bool_or("good").alias("had_good"),
            F.max(F.struct("fetched_at", "run_id", "http_status", "good")).alias(
                "last"
            ),
        )
    )
    status = F.col("last.http_status")
    reason = (
        F.when(status.isNull(), "no_answer")
        .when(status != HTTP_OK, "http_error")
        .otherwise("bad_body")
    )
    return per_media.filter(~F.col("last.good")).select(
        DATE_COLUMN,
        "media_ref",
        "attempts",
        "had_good",
        status.alias("last_status"),
        reason.alias("reason"),
    )
