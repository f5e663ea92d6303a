"""The ingest job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.operators.listings import (
    deduplicate_pages,
    get_latest_stats,
    explode_pages,
)
from viewmill.plans.ingest.envelopes import (
    attach_stats,
    get_latest_listings,
    build_raw_envelopes,
    split_rejects,
)
from viewmill.plans.ingest.runs import (
    summarise_crashed_runs,
    get_failure_messages,
    get_run_messages,
    summarise_runs,
    filter_successful_runs,
)
from viewmill.sources.barred import BLOCKLIST_DIR, MediaBlocklist
from viewmill.sources.host import Pull
from viewmill.sources.ledger import write_run_ledger
from viewmill.sources.partitioned import partition_values
from viewmill.sources.raw_zone import raw_write
from viewmill.sources.scratch import materialise, staged


def ingest(
    pull: Pull,
    raw_root: str,
    ledger_root: str | None = None,
    barred: MediaBlocklist | None = None,
) -> DataFrame:
    """Write envelopes for successful runs, record every run in the ledger, and return the run statuses.

    The ledger is written last, so it never reports unwritten envelopes. The job is idempotent:
    rerunning it after an interruption at any point duplicates neither raw zone content nor ledger rows.
    A live run cannot be replayed, so on error it is recorded as failed and its checkpoint is
    kept for the next run. Media on the ``barred`` blocklist are not written, counted or reported as errors.
    """
    try:
        return _land_and_record(
            pull, _extract_elements(pull, barred), raw_root, ledger_root
        )
    except Exception as error:
        if pull.live and ledger_root is not None:
            crashed = summarise_crashed_runs(pull.runs, error)
            write_run_ledger(crashed, get_failure_messages(crashed), ledger_root)
        raise


def _extract_elements(pull: Pull, barred: MediaBlocklist | None) -> DataFrame:
    """Extract the pull's page elements. Blocklisted ones become empty-page rows so the page still counts as received."""
    elements = (
        explode_pages(deduplicate_pages(pull.pages))
        if pull.elements is None
        else pull.elements
    )
    if barred is None:
        return elements
    is_allowed = ~F.col(BLOCKLIST_DIR)
    masked_columns = {
        name: F.when(is_allowed, F.col(name))
        for name in ("position", "media_id", "name", "media_info")
    }
    return (
        barred.marked(elements)
        .withColumns({**masked_columns, "accepted": F.col("accepted") & is_allowed})
        .drop(BLOCKLIST_DIR)
    )


def _land_and_record(
    pull: Pull, elements: DataFrame, raw_root: str, ledger_root: str | None
) -> DataFrame:
    with staged(elements) as staged_elements:
        summary = materialise(
            summarise_runs(pull.runs, staged_elements, pull.listing_error)
        )
        successful_runs = filter_successful_runs(summary)
        accepted, _ = split_rejects(staged_elements)
        enriched = attach_stats(
            get_latest_listings(accepted), get_latest_stats(pull.replies)
        )
        raw_write(
            build_raw_envelopes(enriched, successful_runs),
            raw_root,
            partition_values(successful_runs),
        )
        if ledger_root is not None:
            write_run_ledger(
                summary, get_run_messages(summary, staged_elements), ledger_root
            )
    if pull.progress:
        pull.progress.finish()
    return summary
