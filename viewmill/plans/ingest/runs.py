"""Status summaries and error messages for ingest runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.functions.times import elapsed_seconds, format_iso_timestamp
from viewmill.plans.ingest.envelopes import split_rejects
from viewmill.schemas import DATE_COLUMN, FAILED, SUCCESS
from viewmill.sources.host import run_date
from viewmill.sources.ledger import DIAGNOSTIC_COLUMNS

# Failure categories recorded in the ledger.
TOKEN_FAILURE = "Token retrieval failed"
FETCH_FAILURE = "Media fetch failed"
UNEXPECTED_FAILURE = "Unexpected error"


def _count_elements_per_run(elements: DataFrame) -> DataFrame:
    return elements.groupBy("run_id").agg(
        F.count_if("accepted").alias("objects"),
        F.count("position").alias("elements"),
        F.min(
            F.when(~F.col("usable"), F.struct("page_no", "cause", "http_status"))
        ).alias("failed_page"),
    )


def _failure_details(
    failure: str, cause: Column | str, detail: Column | str, page: Column | None = None
) -> Column:
    """Build a struct describing a run failure. Messages omit URLs, headers and bodies to avoid leaking the token."""
    page_columns = (
        F.lit(None if page is None else page[name]).cast("int").alias(name)
        for name in ("page_no", "http_status")
    )
    message = F.concat(F.lit(f"{failure}: "), F.lit(detail)).alias("message")
    return F.struct(
        F.lit(failure).alias("failure"),
        F.lit(cause).alias("cause"),
        *page_columns,
        message,
    )


def _build_ledger_rows(
    runs_with_counts: DataFrame, failure_details: Column
) -> DataFrame:
    """Build ledger rows from runs and their element counts. Runs with failure details are marked as failed."""
    outcomes = runs_with_counts.withColumn("diagnosis", failure_details).select(
        "*", "diagnosis.*"
    )
    has_failed = F.col("failure").isNotNull()
    written_count = F.when(has_failed, 0).otherwise(F.col("objects"))
    return outcomes.select(
        "run_id",
        run_date().alias(DATE_COLUMN),
        F.when(has_failed, FAILED).otherwise(SUCCESS).alias("status"),
        "failure",
        written_count.alias("media_processed"),
        written_count.alias("records_ingested"),
        F.when(has_failed, 1)
        .otherwise(F.col("elements") - F.col("objects"))
        .alias("error_count"),
        format_iso_timestamp(F.col("started_at")).alias("start_time"),
        format_iso_timestamp(F.col("ended_at")).alias("end_time"),
        elapsed_seconds(F.col("started_at"), F.col("ended_at")).alias(
            "duration_seconds"
        ),
        *DIAGNOSTIC_COLUMNS,
    )


def summarise_runs(
    runs: DataFrame, elements: DataFrame, listing_error: str | None = None
) -> DataFrame:
    """Summarise each run's page elements into one ledger row.

    A run fails only if it had no token or could not list the media. ``listing_error`` reports a listing
    failure that individual pages do not show. Skipped elements count as errors without failing the run,
    and failed stats lookups do not count as errors.
    """
    page = F.col("failed_page")
    token_error = F.col("token_error")
    status = F.concat(F.lit("(HTTP status "), page["http_status"], F.lit(")"))
    page_error = F.concat_ws(
        " ", page["cause"], F.lit("on page"), page["page_no"], status
    )
    failure_details = (
        F.when(
            token_error.isNotNull(),
            _failure_details(TOKEN_FAILURE, "no_token", token_error),
        )
        .when(
            F.col("elements").isNull(),
            _failure_details(FETCH_FAILURE, "no_page", "no_page was received"),
        )
        .when(
            page.isNotNull(),
            _failure_details(FETCH_FAILURE, page["cause"], page_error, page),
        )
        .otherwise(
            _failure_details(FETCH_FAILURE, "no_paging", listing_error)
            if listing_error
            else None
        )
    )
    return _build_ledger_rows(
        runs.join(_count_elements_per_run(elements), "run_id", "left"), failure_details
    )


def summarise_crashed_runs(runs: DataFrame, error: Exception) -> DataFrame:
    """Build ledger rows for runs that raised an exception before their envelopes were written."""
    zero_counts = dict.fromkeys(("objects", "elements"), F.lit(0).cast("bigint"))
    detail = ": ".join([type(error).__name__, *str(error).strip().splitlines()[:1]])
    return _build_ledger_rows(
        runs.withColumns(zero_counts),
        _failure_details(UNEXPECTED_FAILURE, "crash", detail),
    )


def get_failure_messages(summary: DataFrame) -> DataFrame:
    """Return one ``message`` per failed run, with null ``page_no`` and ``position``."""
    null_columns = (
        F.lit(None).cast("int").alias(name) for name in ("page_no", "position")
    )
    return summary.filter(F.col("status") == FAILED).select(
        "run_id", *null_columns, "message", DATE_COLUMN
    )


def get_run_messages(summary: DataFrame, elements: DataFrame) -> DataFrame:
    """Return one row per error: either a run failure or an element skipped by a successful run."""
    _, rejects = split_rejects(elements)
    skipped = rejects.join(
        filter_successful_runs(summary).select("run_id", DATE_COLUMN), "run_id"
    )
    return get_failure_messages(summary).unionByName(skipped)


def filter_successful_runs(summary: DataFrame) -> DataFrame:
    """Return the successful runs, whose envelopes are written to the raw zone."""
    return summary.filter(F.col("status") == SUCCESS)
