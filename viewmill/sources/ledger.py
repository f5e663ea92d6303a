"""Append-only run ledger: one status row per ingest run and one row per error, partitioned by execution date."""

import logging

from pyspark.sql import DataFrame, SparkSession

from viewmill.sources.partitioned import PartitionedTable, partition_values

log = logging.getLogger(__name__)

_RUNS_SCHEMA = """
    run_id bigint, execution_date string, status string, failure string, media_processed bigint,
    records_ingested bigint, error_count bigint, start_time string, end_time string, duration_seconds double,
    cause string, page_no int, http_status int, message string"""
# Failure details; all null for a successful run.
DIAGNOSTIC_COLUMNS = ("cause", "page_no", "http_status", "message")
_MESSAGES_SCHEMA = (
    "run_id bigint, page_no int, position int, message string, execution_date string"
)
_MESSAGE_KEY = ["run_id", "page_no", "position"]


def ledger_runs_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table of run statuses and failure reasons. Messages are stored separately, since a run can have many."""
    return PartitionedTable(spark, f"{root}/runs", _RUNS_SCHEMA)


def ledger_messages_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the messages table: one row per failed run and per listing element skipped by a successful run."""
    return PartitionedTable(spark, f"{root}/messages", _MESSAGES_SCHEMA)


def _append_missing(
    table: PartitionedTable, df: DataFrame, join_keys: list[str], dates: list[str]
) -> None:
    existing_df = table.read(dates)
    table.append(
        df.join(
            existing_df,
            [df[key].eqNullSafe(existing_df[key]) for key in join_keys],
            "left_anti",
        ),
        dates,
    )


def write_run_ledger(summary_df: DataFrame, messages_df: DataFrame, root: str) -> bool:
    """Append runs and messages that are not yet in the ledger, and return whether the write succeeded.

    Messages are written first, so a recorded run always has all its messages. The data has already
    been ingested at this point, so write failures are logged rather than raised.
    """
    spark = summary_df.sparkSession
    try:
        dates = partition_values(summary_df)
        _append_missing(
            ledger_messages_table(spark, root), messages_df, _MESSAGE_KEY, dates
        )
        _append_missing(ledger_runs_table(spark, root), summary_df, ["run_id"], dates)
    except Exception:
        log.warning("the run ledger at %s could not be written", root, exc_info=True)
        return False
    return True
