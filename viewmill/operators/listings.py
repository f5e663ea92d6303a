"""Parse the hosting API's list pages and stats responses into per-media rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.functions.payloads import (
    decode,
    field_or_unknown,
    is_json_object,
    is_object,
    parse_json_array,
    json_integer,
    parse_json_value,
    get_variant_field,
)
from viewmill.operators.ranking import descending, first_per_key

HTTP_OK = 200
HTTP_UNAUTHORIZED = 401
HTTP_FORBIDDEN = 403
PAGE_KEY = ["run_id", "page_no"]
RESPONSE_KEY = ["run_id", "media_ref", "fetched_at"]
LISTING_KEY = ["run_id", "media_id"]


def success_body() -> Column:
    """Return the response body if the status is 200, otherwise null."""
    return F.when(F.col("http_status") == HTTP_OK, F.col("body"))


def success_json_object() -> Column:
    """Return the response body if the status is 200 and it is a single JSON object, otherwise null."""
    return F.when(is_json_object(success_body()), F.col("body"))


def page_elements() -> Column:
    """Parse a page's elements as variants; null unless it has status 200 and a JSON array body."""
    return parse_json_array(success_body())


def page_element_texts() -> Column:
    """Parse a page's elements as strings, with objects kept as JSON text."""
    return decode(success_body(), "array<string>")


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by run and page number."""
    return pages.dropDuplicates(PAGE_KEY)


def explode_pages(pages: DataFrame) -> DataFrame:
    """Explode each page into one row per element, with a 1-based ``position``.

    ``accepted`` flags elements that are objects, and ``media_info`` holds their JSON text.
    A page without elements yields one row with a null position, where ``usable`` distinguishes an
    empty array from a failed request. For failures, ``fault`` is the error message and ``cause``
    is an error code that distinguishes an expired token from a timeout or a malformed response.
    """
    status = F.col("http_status")
    error_message = (
        F.when(status.isNull(), "got no answer")
        .when(status != HTTP_OK, F.format_string("got HTTP status %d", status))
        .when(F.col("elements").isNull(), "is no JSON array")
    )
    error_code = (
        F.when(F.col("elements").isNotNull(), None)
        .when(status.isNull(), "no_answer")
        .when(status == HTTP_UNAUTHORIZED, "unauthorized")
        .when(status == HTTP_FORBIDDEN, "forbidden")
        .when(status != HTTP_OK, "http_error")
        .when(parse_json_value(F.col("body")).isNull(), "not_json")
        .otherwise("not_array")
    )
    parsed = pages.withColumns(
        {"elements": page_elements(), "texts": page_element_texts()}
    )
    parsed = parsed.select(
        *PAGE_KEY, status, "elements", "texts", error_code.alias("cause")
    )
    exploded = parsed.select(
        "*", F.posexplode_outer("elements").alias("index", "element")
    )
    element = F.col("element")
    media_info = F.when(is_object(element), F.get("texts", F.col("index")))
    return exploded.select(
        *PAGE_KEY,
        F.col("elements").isNotNull().alias("usable"),
        error_message.alias("fault"),
        "cause",
        status,
        (F.col("index") + 1).alias("position"),
        is_object(element).alias("accepted"),
        json_integer(get_variant_field(element, "id")).alias("media_id"),
        field_or_unknown(media_info, "name").alias("name"),
        media_info.alias("media_info"),
    )


def key_responses_by_media(responses: DataFrame) -> DataFrame:
    """Keep responses whose ``media_ref`` is a canonical integer string, and add it as ``media_id``."""
    media_id = F.col("media_ref").try_cast("bigint")
    return responses.filter(media_id.cast("string") == F.col("media_ref")).withColumn(
        "media_id", media_id
    )


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response for each run and media."""
    return first_per_key(
        key_responses_by_media(responses), LISTING_KEY, descending("fetched_at")
    )


def get_latest_stats(responses: DataFrame) -> DataFrame:
    """Return the latest response's ``stats`` JSON for each run and media; null if that request failed."""
    return get_latest_responses(responses).select(
        *LISTING_KEY, success_json_object().alias("stats")
    )
