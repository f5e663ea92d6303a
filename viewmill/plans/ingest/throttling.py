"""Detect when the host throttled stats lookups and measure the request rate it still served."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewmill.functions.times import format_iso_timestamp
from viewmill.operators.listings import RESPONSE_KEY
from viewmill.sources.host_api import TOO_MANY_REQUESTS

_SECONDS_PER_MINUTE = 60


def find_throttled_periods(responses: DataFrame, min_percent: int = 5) -> DataFrame:
    """Return one row per period of consecutive minutes that each had at least ``min_percent`` HTTP 429 responses.

    Runs are aggregated together because they share the host's limit. ``tolerated_per_second`` is the rate of
    non-429 responses during the period, a guide for setting the ingest's rate limit. Duplicate responses
    count once. The unpartitioned window holds one row per throttled minute, so the time range bounds its size.
    """
    status = F.col("http_status")
    minute = F.col("minute")
    throttled_minutes = (
        responses.select(*RESPONSE_KEY, status)
        .distinct()
        .groupBy(
            F.floor(F.unix_seconds("fetched_at") / _SECONDS_PER_MINUTE).alias("minute")
        )
        .agg(
            F.count("*").alias("requests"),
            F.count_if(status == TOO_MANY_REQUESTS).alias("refused"),
            F.count_if(status != TOO_MANY_REQUESTS).alias("answered"),
        )
        .filter(100 * F.col("refused") >= min_percent * F.col("requests"))
    )
    return (
        throttled_minutes.withColumn(
            "spell", minute - F.row_number().over(Window.orderBy(minute))
        )
        .groupBy("spell")
        .agg(
            format_iso_timestamp(
                F.timestamp_seconds(F.min(minute) * _SECONDS_PER_MINUTE)
            ).alias("start_time"),
            F.count("*").alias("minutes"),
            F.sum("requests").alias("requests"),
            F.sum("refused").alias("refused"),
            (F.max("requests") / _SECONDS_PER_MINUTE).alias("peak_per_second"),
            (F.avg("answered") / _SECONDS_PER_MINUTE).alias("tolerated_per_second"),
        )
        .drop("spell")
    )
