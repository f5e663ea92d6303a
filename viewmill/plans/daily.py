"""The end-to-end daily pipeline: ingest, curate, publish, report."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from viewmill.plans.curate.job import curate_documents, read_raw_documents
from viewmill.plans.dashboard.panels import key_metrics
from viewmill.plans.ingest.job import ingest
from viewmill.plans.ingest.runs import filter_successful_runs
from viewmill.sources.barred import MediaBlocklist
from viewmill.sources.catalog import Catalog
from viewmill.sources.host import Pull
from viewmill.sources.lake import Lake
from viewmill.sources.partitioned import partition_values
from viewmill.sources.raw_zone import LINES_LAYOUT
from viewmill.sources.warehouse import PublishValidator, read_warehouse


class DailyRunResult(NamedTuple):
    """The output of each stage: ingestion run statuses, curated row counts and key metrics."""

    runs: DataFrame
    counts: DataFrame
    key_metrics: DataFrame


def run_daily(
    pull: Pull,
    lake: Lake,
    catalog: Catalog | None = None,
    now: datetime | None = None,
    gate: PublishValidator | None = None,
) -> DailyRunResult:
    """Ingest a pull, curate it into the warehouse and report on the ingested dates.

    Each stage reads the previous stage's stored output and is safe to retry, so an interrupted
    run can be recovered by rerunning the pipeline.
    """
    spark = pull.runs.sparkSession
    runs = ingest(pull, lake.raw, lake.ledger, MediaBlocklist(spark, lake.barred))
    dates = partition_values(filter_successful_runs(runs))
    counts = curate_documents(
        read_raw_documents(spark, lake, dates), lake, LINES_LAYOUT, now=now, gate=gate
    )
    if catalog is not None:
        catalog.register(lake.warehouse)
    return DailyRunResult(
        runs, counts, key_metrics(*read_warehouse(spark, lake.warehouse, dates))
    )
