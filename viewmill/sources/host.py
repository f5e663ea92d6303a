"""Video host API responses for ingest runs, fetched live or replayed from a recording."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.times import checked_date, format_iso_timestamp, utc_now
from viewmill.operators.listings import LISTING_KEY, explode_pages, page_elements
from viewmill.schemas import DATE_COLUMN, MEDIA_PAGES_SCHEMA, STATS_REPLIES_SCHEMA
from viewmill.sources.host_api import HostApi, RateLimitedClient
from viewmill.sources.partitioned import (
    PartitionedTable,
    hash_bucket,
    empty_df,
    partition_writer,
)
from viewmill.sources.progress import Progress
from viewmill.sources.scratch import materialise
from viewmill.sources.tables import read_table

_PAGES_PER_BATCH = 100
_REQUESTS_SCHEMA = "run_id bigint, media_id bigint"


@dataclass(frozen=True)
class Pull:
    """Ingest runs with their listing pages and stats responses.

    A recording can be replayed with the same run ids; a ``live`` run happens only once.
    ``listing_error`` describes a listing-level error that cannot be detected from a single page.
    ``progress`` is the checkpoint a later process can resume from until the run is recorded.
    Sources without pages provide the listing's ``elements`` instead.
    """

    runs: DataFrame
    pages: DataFrame
    replies: DataFrame
    live: bool = False
    listing_error: str | None = None
    progress: Progress | None = None
    elements: DataFrame | None = None


def make_run_id(started_at: datetime) -> int:
    """Derive a run id from the start time in epoch microseconds, so later runs have higher ids."""
    return round(started_at.timestamp() * 1_000_000)


def build_run_df(
    spark: SparkSession,
    execution_date: str | None,
    started_at: datetime,
    ended_at: datetime,
    token_error: str | None = None,
) -> DataFrame:
    """Build a single-row DataFrame with the ``ingest_runs`` schema."""
    return spark.range(1, numPartitions=1).select(
        F.lit(make_run_id(started_at)).cast("bigint").alias("run_id"),
        F.lit(execution_date).cast("string").alias(DATE_COLUMN),
        F.lit(started_at).alias("started_at"),
        F.lit(ended_at).alias("ended_at"),
        F.lit(token_error).cast("string").alias("token_error"),
    )


def run_date() -> Column:
    """Return the run's requested execution date, falling back to its UTC start date."""
    return F.coalesce(
        DATE_COLUMN, format_iso_timestamp(F.col("started_at"), date_only=True)
    )


def read_recorded_pull(
    spark: SparkSession, data_dir: str, execution_date: str | None = None
) -> Pull:
    """Read the runs recorded in ``data_dir``, optionally filtered to one execution date."""
    runs_df, pages_df, responses_df = (
        read_table(spark, data_dir, name)
        for name in ("ingest_runs", "media_pages", "stats_replies")
    )
    if execution_date is None:
        return Pull(runs_df, pages_df, responses_df)
    runs_df = runs_df.where(run_date() == checked_date(execution_date))
    return Pull(
        runs_df,
        pages_df.join(runs_df, "run_id", "left_semi"),
        responses_df.join(runs_df, "run_id", "left_semi"),
    )


def fetch_media_pages(
    spark: SparkSession, api: HostApi, run_id: int, progress: Progress | None = None
) -> DataFrame:
    """Eagerly fetch the listing pages, distributed round-robin across ``api.concurrency`` tasks.

    Pages are checkpointed in chunks, so a failed task repeats only its part of one chunk.
    Chunks already checkpointed in ``progress`` are not fetched again.
    """
    pages_per_task = max(api.pages_per_task, 2)
    schema = f"{MEDIA_PAGES_SCHEMA}, last boolean"

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for first_page in (
            int(page_no) for batch in batches for page_no in batch["id"]
        ):
            page_iter = islice(RateLimitedClient(api).pages(first_page), pages_per_task)
            while pages := list(islice(page_iter, _PAGES_PER_BATCH)):
                yield pd.DataFrame(
                    pages, columns=["page_no", "http_status", "body", "last"]
                ).assign(run_id=run_id)

    def build_pages_writer(start_page: int) -> DataFrameWriter:
        return (
            spark.range(start_page, start_page + api.concurrency, 1, api.concurrency)
            .mapInPandas(fetch_partition, schema)
            .write
        )

    progress = progress or Progress.in_scratch(spark)
    chunk_paths = []
    max_page = 0
    done = False
    while not done:
        chunk_paths.append(
            progress.step(
                f"pages-{max_page + 1}", partial(build_pages_writer, max_page + 1)
            )
        )
        max_page, done = (
            spark.read.schema(schema)
            .parquet(chunk_paths[-1])
            .agg(F.max("page_no"), F.max("last"))
            .first()
        )
    return (
        spark.read.schema(MEDIA_PAGES_SCHEMA)
        .parquet(*chunk_paths)
        .withColumn("run_id", F.lit(run_id).cast("bigint"))
    )


def detect_pagination_error(pages_df: DataFrame) -> str | None:
    """Return an error message if two non-empty pages are identical, which means the listing is incomplete."""
    non_empty_df = pages_df.where(F.size(page_elements()) > 0)
    page_ranges_df = non_empty_df.groupBy(F.sha2("body", 256)).agg(
        F.min("page_no").alias("first"), F.max("page_no").alias("last")
    )
    duplicate = (
        page_ranges_df.where("first < last")
        .agg(F.min(F.struct("first", "last")))
        .first()[0]
    )
    return (
        duplicate
        and f"paging had no effect, as page {duplicate.last} repeats page {duplicate.first}"
    )


def fetch_stats(
    media_df: DataFrame, api: HostApi, progress: Progress | None = None
) -> DataFrame:
    """Fetch one stats response per ``run_id`` and ``media_id``, with at most ``api.concurrency`` requests in flight.

    A failed request still produces a row, with a null status if there was no response. Requests run
    eagerly and are checkpointed in chunks, so a failed task repeats only its part of one chunk.
    Chunks already checkpointed in ``progress`` are not fetched again and keep the id of the run that planned them.
    """

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = RateLimitedClient(api)
        for batch in batches:
            responses = [
                (*client.stats(media_id), datetime.now(UTC))
                for media_id in batch["media_id"]
            ]
            responses_pdf = pd.DataFrame(
                responses, columns=["http_status", "body", "fetched_at"]
            )
            yield responses_pdf.assign(
                run_id=batch["run_id"].array,
                media_ref=batch["media_id"].astype(str).array,
            )

    def build_requests_writer() -> DataFrameWriter:
        requests_df = materialise(media_df.select(LISTING_KEY).dropna().distinct())
        num_chunks = 1 + requests_df.count() // (api.concurrency * api.lookups_per_task)
        return partition_writer(
            requests_df.withColumn("wave", hash_bucket("media_id", num_chunks)),
            "wave",
            range(num_chunks),
        )

    def build_responses_writer(path: str) -> DataFrameWriter:
        requests_df = spark.read.schema(_REQUESTS_SCHEMA).parquet(path)
        repartitioned_df = requests_df.repartition(
            api.concurrency, *LISTING_KEY
        ).sortWithinPartitions(LISTING_KEY)
        return repartitioned_df.mapInPandas(fetch_partition, STATS_REPLIES_SCHEMA).write

    spark = media_df.sparkSession
    progress = progress or Progress.in_scratch(spark)
    request_paths = PartitionedTable(
        spark,
        progress.step("requests", build_requests_writer),
        _REQUESTS_SCHEMA,
        "wave",
    ).folders()
    response_paths = [
        progress.step(f"replies-{chunk_id}", partial(build_responses_writer, path))
        for chunk_id, path in request_paths.items()
    ]
    return (
        spark.read.schema(STATS_REPLIES_SCHEMA).parquet(*response_paths)
        if response_paths
        else empty_df(spark, STATS_REPLIES_SCHEMA)
    )


def read_token(get_secret: Callable[[], str]) -> tuple[str, str | None]:
    """Return ``(token, None)``, or an empty token and an error message if the secret is unavailable or invalid."""
    try:
        token = (get_secret() or "").strip()
    except Exception as error:
        return "", f"{type(error).__name__}: {error}"
    # The HTTP client would reject such a token and leak it in the error message.
    if not (token.isascii() and token.isprintable()):
        return "", "the secret is not one line of ASCII"
    return token, None if token else "the secret is empty"


def run_live_pull(
    spark: SparkSession,
    api: HostApi,
    get_secret: Callable[[], str],
    execution_date: str | None = None,
    progress_root: str | None = None,
) -> Pull:
    """Run one pull against the live API, authenticating with the token from ``get_secret``.

    Pages and responses are persisted as they arrive, so downstream steps and their retries never call
    the API again. With ``progress_root``, this also holds across processes: a run resumes from the checkpoint
    of an interrupted run for the same date. The token never appears in a column, query plan or file.
    """
    validated_date = checked_date(execution_date) if execution_date else None
    started_at = utc_now()
    run_id = make_run_id(started_at)
    token, token_error = read_token(get_secret)
    api = replace(api, token=token)
    resumable = progress_root and not token_error
    progress = (
        Progress.resume(
            spark, progress_root, validated_date or f"{started_at:%Y-%m-%d}", api
        )
        if resumable
        else None
    )

    pages_df = (
        empty_df(spark, MEDIA_PAGES_SCHEMA)
        if token_error
        else fetch_media_pages(spark, api, run_id, progress)
    )
    listing_df = explode_pages(pages_df)
    listing_error = detect_pagination_error(pages_df)
    # A run with a failed page ingests nothing, so skip its stats requests.
    listing_complete = (
        not listing_error and listing_df.where(~F.col("usable")).isEmpty()
    )
    responses_df = (
        fetch_stats(listing_df, api, progress)
        if listing_complete
        else empty_df(spark, STATS_REPLIES_SCHEMA)
    )
    responses_df = responses_df.withColumn("run_id", F.lit(run_id))

    runs_df = build_run_df(spark, validated_date, started_at, utc_now(), token_error)
    return Pull(
        materialise(runs_df),
        pages_df,
        responses_df,
        live=True,
        listing_error=listing_error,
        progress=progress,
    )
