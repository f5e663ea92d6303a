"""Streaming jobs that monitor stats lookups during ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.payloads import (
    json_integer,
    parse_json_value,
    get_variant_field,
)
from viewmill.functions.times import format_iso_timestamp
from viewmill.operators.listings import (
    HTTP_OK,
    LISTING_KEY,
    RESPONSE_KEY,
    explode_pages,
    key_responses_by_media,
    success_body,
)
from viewmill.operators.ranking import descending, first_per_key
from viewmill.operators.snapshots import drop_null_media_ids
from viewmill.sources.deltas import DeltaTable
from viewmill.sources.partitioned import MergedTable, upsert_by
from viewmill.streaming.base import StreamJob

HTTP_TOO_MANY_REQUESTS = 429


class ListingResponseJoin(StreamJob):
    """Matches each listed media with its responses so far, regardless of arrival order.

    A stream-stream outer join needs a watermark, which would drop late responses. Instead, listings
    and responses are unioned into one stream and aggregated by media in Spark's state store.
    A batch then emits and stores only the media that it updates.
    """

    inputs = ("media_pages", "stats_replies")
    output_mode = "update"
    _SCHEMA = "run_id bigint, media_id bigint, listings bigint, replies bigint, http_status int, plays bigint"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._matches = DeltaTable(
            spark, f"{root}/matches", self._SCHEMA, self._fullest
        )

    def prepare(self, pages_df: DataFrame, responses_df: DataFrame) -> DataFrame:
        listings_df = drop_null_media_ids(explode_pages(pages_df)).select(
            *LISTING_KEY, "page_no", "position"
        )
        plays = json_integer(
            get_variant_field(parse_json_value(success_body()), "play_count")
        )
        stats_df = key_responses_by_media(responses_df).select(
            *LISTING_KEY, "fetched_at", "http_status", plays.alias("plays")
        )
        events_df = listings_df.unionByName(
            stats_df, allowMissingColumns=True
        ).distinct()
        return events_df.groupBy(LISTING_KEY).agg(
            F.count("position").alias("listings"),
            F.count("fetched_at").alias("replies"),
            F.max_by("http_status", "fetched_at").alias("http_status"),
            F.max_by("plays", "fetched_at").alias("plays"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._matches.append(batch_df.filter(F.col("listings") > 0))

    def result(self) -> DataFrame:
        return self._matches.read()

    @staticmethod
    def _fullest(versions_df: DataFrame) -> DataFrame:
        """Return the latest row per listing key. Counts only increase, so it is the row with the highest counts."""
        return first_per_key(
            versions_df, LISTING_KEY, descending("listings", "replies")
        )


class ErrorWindows(StreamJob):
    """Counts requests and failures in ten-minute windows that slide every five minutes.

    Spark's state store deduplicates responses and keeps the counts, so cost is proportional to batch size.
    There is no watermark, so late responses are never dropped and the state grows with the responses.
    """

    inputs = ("stats_replies",)
    output_mode = "update"
    _SCHEMA = """
        window_start string, requests bigint, failures bigint, throttled bigint, timeouts bigint,
        failure_rate double, day string"""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._windows = MergedTable(spark, f"{root}/windows", self._SCHEMA, "day")

    def prepare(self, responses_df: DataFrame) -> DataFrame:
        status = F.col("http_status")
        window_start = F.col("window.start")
        return (
            responses_df.select(*RESPONSE_KEY, "http_status")
            .dropDuplicates(RESPONSE_KEY)
            .groupBy(F.window("fetched_at", "10 minutes", "5 minutes"))
            .agg(
                F.count("*").alias("requests"),
                F.count_if(~status.eqNullSafe(HTTP_OK)).alias("failures"),
                F.count_if(status == HTTP_TOO_MANY_REQUESTS).alias("throttled"),
                F.count_if(status.isNull()).alias("timeouts"),
            )
            .withColumns(
                {
                    "window_start": F.substring(
                        format_iso_timestamp(window_start), 1, 19
                    ),
                    "failure_rate": F.col("failures") / F.col("requests"),
                    "day": format_iso_timestamp(window_start, date_only=True),
                }
            )
            .drop("window")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._windows.upsert(batch_df, upsert_by(["window_start"]))

    def result(self) -> DataFrame:
        return self._windows.read().drop("day")
