"""Run individual ingest steps on a data directory's recorded responses to inspect their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions import payloads, times
from viewmill.operators.listings import (
    LISTING_KEY,
    PAGE_KEY,
    deduplicate_pages,
    get_latest_responses,
    get_latest_stats,
    explode_pages,
)
from viewmill.plans.ingest import envelopes, job, runs
from viewmill.schemas import DATE_COLUMN, FAILED, STATS_TYPE
from viewmill.sources import ledger, raw_zone
from viewmill.sources.host import read_recorded_pull, run_date
from viewmill.sources.lake import Lake
from viewmill.sources.scratch import materialise
from viewmill.sources.tables import read_table


def _read_list_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_pages(deduplicate_pages(read_table(spark, data_dir, "media_pages")))


def _enrich_listings(
    spark: SparkSession, data_dir: str, elements: DataFrame
) -> DataFrame:
    accepted, _ = envelopes.split_rejects(elements)
    stats = get_latest_stats(read_table(spark, data_dir, "stats_replies"))
    return envelopes.attach_stats(envelopes.get_latest_listings(accepted), stats)


def _compute_run_results(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the run statuses and their error messages."""
    elements = materialise(
        _read_list_elements(spark, data_dir).drop("media_id", "name", "media_info")
    )
    summary = materialise(
        runs.summarise_runs(read_table(spark, data_dir, "ingest_runs"), elements)
    )
    return summary, runs.get_run_messages(summary, elements)


def _with_messages(summary: DataFrame, messages: DataFrame) -> DataFrame:
    statuses = summary.select(
        "run_id", DATE_COLUMN, "status", "records_ingested", "error_count"
    )
    return statuses.join(messages.select("run_id", "message"), "run_id", "left")


def media_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per list element, or a single row for an empty page or a failed page and its fault."""
    return _read_list_elements(spark, data_dir).select(
        *PAGE_KEY, "fault", "position", "accepted", "media_id"
    )


def stats_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stats response per run and listed media item, flagging whether one was received."""
    requests = (
        _read_list_elements(spark, data_dir).select(LISTING_KEY).dropna().distinct()
    )
    latest_responses = get_latest_responses(
        read_table(spark, data_dir, "stats_replies")
    ).withColumn("answered", F.lit(True))
    responses = latest_responses.select(*LISTING_KEY, "answered", "http_status", "body")
    return requests.join(responses, LISTING_KEY, "left").fillna({"answered": False})


def field_or_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed media item's name: 'unknown' if the field is missing, null if it is explicitly null."""
    accepted, _ = envelopes.split_rejects(_read_list_elements(spark, data_dir))
    return accepted.select(*PAGE_KEY, "position", "media_id", "name")


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected list elements with their error messages."""
    _, rejects = envelopes.split_rejects(_read_list_elements(spark, data_dir))
    return rejects


def attach_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each run's media to the stats it fetched. Stats are null where the lookup failed."""
    enriched = _enrich_listings(spark, data_dir, _read_list_elements(spark, data_dir))
    decoded = enriched.withColumn("stats", payloads.decode(F.col("stats"), STATS_TYPE))
    return decoded.select(*LISTING_KEY, "name", "stats.play_count", "stats.engagement")


def raw_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the envelopes that successful runs would write, with their payload field counts."""
    elements = materialise(_read_list_elements(spark, data_dir))
    successful_runs = runs.filter_successful_runs(
        runs.summarise_runs(read_table(spark, data_dir, "ingest_runs"), elements)
    )
    lines = envelopes.build_raw_envelopes(
        _enrich_listings(spark, data_dir, elements), successful_runs
    )
    line = F.col("line")
    metadata = payloads.decode(
        line, "run_id bigint, media_id bigint, ingestion_timestamp string"
    )
    return lines.select(
        DATE_COLUMN,
        metadata.alias("stamp"),
        payloads.parse_json_value(line).alias("envelope"),
    ).select(
        DATE_COLUMN,
        "stamp.*",
        payloads.key_count(F.col("envelope"), "media_info").alias("media_fields"),
        payloads.key_count(F.col("envelope"), "stats").alias("stats_fields"),
    )


def raw_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a table of raw writes into the raw zone as JSON lines, and read back the current envelopes."""
    root = Lake.in_scratch(spark).raw
    raw_zone.raw_write(
        envelopes.serialise_envelopes(read_table(spark, data_dir, "raw_envelopes")),
        root,
    )
    return raw_zone.read_latest_envelopes(spark, root).select(
        DATE_COLUMN,
        "media_id",
        "name",
        "ingestion_timestamp",
        "media_info.description",
        "stats.hours_watched",
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's status with its error messages, one per row, without writing to the lake."""
    return _with_messages(*_compute_run_results(spark, data_dir))


def run_ledger_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record run statuses and messages in a ledger, and read the ledger back."""
    root = Lake.in_scratch(spark).ledger
    ledger.write_run_ledger(*_compute_run_results(spark, data_dir), root)
    return _with_messages(
        ledger.ledger_runs_table(spark, root).read(),
        ledger.ledger_messages_table(spark, root).read(),
    )


def json_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each ledger record to the JSON payload returned to callers of the ingest."""
    status = F.struct(
        DATE_COLUMN,
        "start_time",
        "status",
        "media_processed",
        "records_ingested",
        "errors",
        "end_time",
    )
    return read_table(spark, data_dir, "run_ledger").select(
        "run_id", payloads.build_json_payload(status).alias("body")
    )


def iso_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's execution date and UTC start and end times, formatted as in the ledger and envelopes."""
    return read_table(spark, data_dir, "ingest_runs").select(
        "run_id",
        run_date().alias(DATE_COLUMN),
        times.format_iso_timestamp(F.col("started_at")).alias("start_time"),
        times.format_iso_timestamp(F.col("ended_at")).alias("end_time"),
    )


def elapsed_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger record's reported duration alongside the duration computed from its timestamps."""
    start, end = (times.parse_utc(F.col(name)) for name in ("start_time", "end_time"))
    return read_table(spark, data_dir, "run_ledger").select(
        "run_id",
        "end_time",
        "duration_seconds",
        times.elapsed_seconds(start, end).alias("elapsed_seconds"),
    )


def ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ingest and return ledger totals alongside raw zone media counts for each date."""
    lake = Lake.in_scratch(spark)
    job.ingest(read_recorded_pull(spark, data_dir), lake.raw, lake.ledger)
    reported = (
        ledger.ledger_runs_table(spark, lake.ledger)
        .read()
        .groupBy(DATE_COLUMN)
        .agg(
            F.count("*").alias("runs"),
            F.count_if(F.col("status") == FAILED).alias("failed_runs"),
            F.sum("records_ingested").alias("records_ingested"),
        )
    )
    stored = (
        raw_zone.read_latest_envelopes(spark, lake.raw)
        .groupBy(DATE_COLUMN)
        .agg(F.count("*").alias("stored_media"))
    )
    return reported.join(stored, DATE_COLUMN, "left").fillna(0)
