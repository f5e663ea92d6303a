"""The curation job. Both tables are published atomically as one version, so partial writes are never visible and reruns are safe."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.times import checked_date, utc_now
from viewmill.operators.envelopes import WRITE_TIEBREAKERS
from viewmill.operators.snapshots import filter_snapshot
from viewmill.plans.curate.counts import count_documents, with_status
from viewmill.plans.curate.tables import (
    get_added_columns,
    dedup_media,
    dim_media,
    fact_engagement,
    write_order,
)
from viewmill.schemas import DATE_COLUMN, DIM_TABLE, FACT_TABLE, FAILED
from viewmill.sources.lake import Lake
from viewmill.sources.partitioned import write_timestamped_output
from viewmill.sources.raw_zone import (
    FILE_TIEBREAKERS,
    LINE_TIEBREAKERS,
    LINES_LAYOUT,
    raw_lines_table,
    scan_raw_zone,
)
from viewmill.sources.scratch import staged
from viewmill.sources.versions import Version
from viewmill.sources.warehouse import (
    PublishValidator,
    Warehouse,
    max_row_counts_by_date,
    write_snapshots,
)

log = logging.getLogger(__name__)


class NoRecordsError(RuntimeError):
    """Raised when there are no records to curate, before anything is written."""


def require_rows(dates_with_records: Sequence[str], source_name: str) -> None:
    """Raise ``NoRecordsError`` on empty input, which would otherwise leave stale rows in place and appear to succeed."""
    if not dates_with_records:
        raise NoRecordsError(f"no records to curate in {source_name}")


@contextmanager
def _build_latest_rows(
    envelopes: DataFrame,
    tiebreakers: Sequence[str],
    warehouse_root: str,
    now: datetime | None,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield dimension and fact rows for the latest write per date and media, deduplicating once for both tables."""
    now = now or utc_now()
    added_columns = (
        Warehouse(envelopes.sparkSession, warehouse_root).version().added_columns
    )
    with staged(dedup_media(envelopes, tiebreakers)) as latest:
        order_col = write_order(tiebreakers)
        yield dim_media(
            latest, now, order_col, *get_added_columns(latest, added_columns)
        ), fact_engagement(latest, now, order_col)


def curate_writes(
    writes: DataFrame, warehouse_root: str, now: datetime | None = None
) -> list[str]:
    """Curate raw writes into the warehouse and return the overwritten dates."""
    row_counts = max_row_counts_by_date(writes)
    require_rows(list(row_counts), "the raw zone")
    with _build_latest_rows(writes, WRITE_TIEBREAKERS, warehouse_root, now) as tables:
        return list(write_snapshots(*tables, warehouse_root, row_counts).changed)


def load_writes(
    writes: DataFrame,
    warehouse: Warehouse,
    label: str,
    now: datetime | None = None,
    gate: PublishValidator | None = None,
) -> Version:
    """Publish a version that overwrites the dates in ``writes``. Empty input still publishes a version."""
    with _build_latest_rows(writes, WRITE_TIEBREAKERS, warehouse.root, now) as (
        dim,
        fact,
    ):
        return warehouse.load(dim, fact, max_row_counts_by_date(dim), label, gate)


def patch_writes(
    writes: DataFrame, warehouse_root: str, now: datetime | None = None
) -> None:
    """Upsert raw writes by date and media without reading existing rows."""
    with _build_latest_rows(writes, WRITE_TIEBREAKERS, warehouse_root, now) as (
        dim,
        fact,
    ):
        if row_counts := max_row_counts_by_date(dim):
            Warehouse(writes.sparkSession, warehouse_root).patch(dim, fact, row_counts)


@contextmanager
def _validate_documents(
    documents: DataFrame, lake: Lake, now: datetime, whole_dates: bool
) -> Iterator[tuple[DataFrame, list]]:
    """Parse the documents once, quarantine rejected ones, and yield the valid envelopes and per-date counts.

    If ``whole_dates`` is true, a date with no valid envelopes fails and nothing is written for it, even to quarantine.
    """
    with staged(documents) as parsed:
        counts = sorted(count_documents(parsed).collect())
        if dates := [
            row[DATE_COLUMN]
            for row in counts
            if row["rejected"] and (row["raw_rows"] or not whole_dates)
        ]:
            rejected = parsed.filter(F.col("rejected") & F.col(DATE_COLUMN).isin(dates))
            write_timestamped_output(
                rejected.select(DATE_COLUMN, "path", "content"),
                f"{lake.quarantine}/documents",
                now,
            )
        yield parsed.filter(~F.col("rejected")), counts


def _valid_counts_by_date(counts: list[Row]) -> dict[str, int]:
    return {row[DATE_COLUMN]: row["raw_rows"] for row in counts if row["raw_rows"]}


def _build_count_report(
    spark: SparkSession, counts: list[Row], version: Version
) -> DataFrame:
    """Report document and output row counts per date, using write-time counts to avoid rereading the tables."""
    count_fields = dict.fromkeys(
        ("raw_rows", "rejected", "dim_rows", "fact_rows"), pa.int64()
    )
    report_rows = []
    for row in counts:
        written_counts = (
            (
                version.rows(table, row[DATE_COLUMN])
                if row[DATE_COLUMN] in version.changed
                else 0
            )
            for table in (DIM_TABLE, FACT_TABLE)
        )
        report_rows.append(
            row.asDict() | dict(zip(("dim_rows", "fact_rows"), written_counts))
        )
        log.info("curated %s", report_rows[-1])
    report = with_status(
        spark.createDataFrame(
            pa.Table.from_pylist(
                report_rows, pa.schema({DATE_COLUMN: pa.string(), **count_fields})
            )
        )
    )
    return report.withColumn(
        "status",
        F.when(F.col(DATE_COLUMN).isin(list(version.held)), FAILED).otherwise(
            F.col("status")
        ),
    )


def curate_documents(
    documents: DataFrame,
    lake: Lake,
    layout: str,
    execution_date: str | None = None,
    now: datetime | None = None,
    gate: PublishValidator | None = None,
) -> DataFrame:
    """Curate parsed raw documents into the warehouse, overwriting their dates, and return per-date counts.

    Rejected documents are quarantined. A date with no records is reported as failed and nothing
    is written for it; other dates are still processed. If that date is the requested ``execution_date``,
    ``NoRecordsError`` is raised. Dates blocked by the ``gate`` validator are also reported as failed.

    In the lines layout, both tables are deduplicated to the latest write. In the files layout, storage
    has already overwritten earlier writes, so every file becomes a fact row, including duplicate copies.
    """
    spark = documents.sparkSession
    now = now or utc_now()
    if execution_date is not None:
        documents = filter_snapshot(documents, checked_date(execution_date))
    with _validate_documents(documents, lake, now, whole_dates=True) as (
        envelopes,
        counts,
    ):
        row_counts, version = _valid_counts_by_date(counts), Version()
        if execution_date is not None:
            require_rows(list(row_counts), execution_date)
        if row_counts and layout == LINES_LAYOUT:
            with _build_latest_rows(
                envelopes, LINE_TIEBREAKERS, lake.warehouse, now
            ) as tables:
                version = write_snapshots(*tables, lake.warehouse, row_counts, gate)
        elif row_counts:
            added_columns = get_added_columns(
                envelopes, Warehouse(spark, lake.warehouse).version().added_columns
            )
            dim = dim_media(
                dedup_media(envelopes, FILE_TIEBREAKERS), now, *added_columns
            )
            version = write_snapshots(
                dim, fact_engagement(envelopes, now), lake.warehouse, row_counts, gate
            )
    return _build_count_report(spark, counts, version)


def patch_documents(
    documents: DataFrame, lake: Lake, now: datetime | None = None
) -> None:
    """Upsert newly parsed lines into already curated dates without reading earlier lines or the curated tables."""
    now = now or utc_now()
    with _validate_documents(documents, lake, now, whole_dates=False) as (
        envelopes,
        counts,
    ):
        if row_counts := _valid_counts_by_date(counts):
            with _build_latest_rows(
                envelopes, LINE_TIEBREAKERS, lake.warehouse, now
            ) as tables:
                Warehouse(documents.sparkSession, lake.warehouse).patch(
                    *tables, row_counts
                )


def read_raw_documents(
    spark: SparkSession,
    lake: Lake,
    dates: list[str] | None = None,
    layout: str = LINES_LAYOUT,
) -> DataFrame:
    """Read documents from the raw zone, including the source fields of any columns added to the warehouse."""
    raw_lines_table(spark, lake.raw).recover()
    return scan_raw_zone(
        spark,
        lake.raw,
        dates,
        layout,
        Warehouse(spark, lake.warehouse).version().added_columns,
    )


def curate(
    spark: SparkSession,
    lake: Lake,
    execution_date: str | None = None,
    layout: str = LINES_LAYOUT,
    now: datetime | None = None,
    gate: PublishValidator | None = None,
) -> DataFrame:
    """Curate one date, or all dates, from the raw zone and return per-date counts."""
    documents = read_raw_documents(
        spark, lake, [execution_date] if execution_date else None, layout
    )
    return curate_documents(documents, lake, layout, execution_date, now, gate)
