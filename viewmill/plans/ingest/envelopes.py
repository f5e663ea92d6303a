"""Build raw zone envelopes from media listings and their stats."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.functions.payloads import build_json_payload, to_single_line_json
from viewmill.operators.listings import LISTING_KEY
from viewmill.operators.ranking import descending, first_per_key
from viewmill.schemas import DATE_COLUMN

EMPTY_STATS = "{}"


def split_rejects(elements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split list elements into valid media objects and rejects, with an error ``message`` for each reject."""
    present = elements.filter(F.col("position").isNotNull())
    message = F.format_string(
        "Processing error: element %d of page %d is no object", "position", "page_no"
    )
    rejects = present.filter(~F.col("accepted")).select(
        "run_id", "page_no", "position", message.alias("message")
    )
    return present.filter("accepted"), rejects


def get_latest_listings(accepted: DataFrame) -> DataFrame:
    """Deduplicate by run and media id, keeping the element listed last. Null ids count as a single key."""
    latest = first_per_key(accepted, LISTING_KEY, descending("page_no", "position"))
    return latest.select(*LISTING_KEY, "name", "media_info")


def attach_stats(media: DataFrame, stats: DataFrame) -> DataFrame:
    """Left join media to the ``stats`` from the same run, defaulting to empty stats where the lookup failed."""
    joined = media.join(stats.select(*LISTING_KEY, "stats"), LISTING_KEY, "left")
    return joined.withColumn("stats", F.coalesce("stats", F.lit(EMPTY_STATS)))


def serialise_envelopes(writes: DataFrame) -> DataFrame:
    """Serialise a table of raw writes to JSON lines for the raw zone, preserving explicit nulls."""
    tie_breaker = F.col("write_id").alias("run_id")
    fields = F.struct(
        "media_id", "name", "media_info", "stats", "ingestion_timestamp", tie_breaker
    )
    return writes.select(build_json_payload(fields).alias("line"), DATE_COLUMN)


def envelope_line() -> Column:
    """Serialise an envelope's fields to one ``line``, embedding the JSON strings ``media_info`` and ``stats``."""
    return build_json_payload(
        F.struct("media_id", "name", "ingestion_timestamp", "run_id"),
        media_info=to_single_line_json(F.col("media_info")),
        stats=to_single_line_json(F.col("stats")),
    ).alias("line")


def build_raw_envelopes(enriched: DataFrame, runs: DataFrame) -> DataFrame:
    """Build one JSON ``line`` per media item in the given runs, preserving the full host payloads.

    Envelopes use the run's start time rather than the wall clock. Replaying a run therefore
    produces identical lines and cannot supersede those of a later run.
    """
    run_timestamps = runs.select(
        "run_id", DATE_COLUMN, F.col("start_time").alias("ingestion_timestamp")
    )
    return enriched.join(run_timestamps, "run_id").select(envelope_line(), DATE_COLUMN)
