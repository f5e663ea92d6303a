"""Test that the reporting table matches the warehouse after loads, patches, rollbacks, failures and erasure."""

import pytest

from tests.tables import (
    create_curated_dfs,
    day,
    envelope,
    get_file_mtimes,
    create_df,
    collect_sorted_rows,
    make_snapshot_row,
)
from viewmill.cli import main
from viewmill.plans.curate.job import patch_writes
from viewmill.plans.dashboard.publishing import build_reporting_rows
from viewmill.plans.dashboard.reporting import ReportingTable
from viewmill.plans.history.erasure import erase_media
from viewmill.sources.warehouse import Warehouse


@pytest.fixture
def table(spark, lake) -> ReportingTable:
    """Return an unmaterialised table whose warehouse has three complete dates in two buckets and one without facts."""
    rows = [
        make_snapshot_row(date, n, plays=date, title=f"on {date}")
        for date in range(4)
        for n in (None, *range(9))
    ]
    warehouse = Warehouse(spark, lake.warehouse, rows_per_bucket=8)
    warehouse.load(*create_curated_dfs(spark, rows, rows[:30] + rows[:3]))
    return ReportingTable(warehouse, lake.reporting)


def assert_matches_warehouse(table: ReportingTable) -> None:
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        build_reporting_rows(*table.warehouse.read_both())
    )


def test_multiple_dates_are_joined_without_shuffle(table, plan_of):
    version = table.warehouse.version()
    plan = plan_of(table.joined(table.missing(version), version))
    assert (
        "Exchange" not in plan and plan.count("SelectedBucketsCount: 2 out of 2") == 6
    )


def test_refresh_rebuilds_only_changed_dates_and_reads_are_never_stale(
    spark, lake, table
):
    assert main(["reporting", "--lake", lake.root]) == 0
    mtimes_before = get_file_mtimes(lake.reporting)
    assert mtimes_before and table.refresh() == []

    patch_writes(
        create_df(spark, "raw_envelopes", [envelope(1, 1, 5, 70)]), lake.warehouse
    )
    assert_matches_warehouse(table)
    assert (
        table.refresh() == [day(1)]
        and mtimes_before.items() < get_file_mtimes(lake.reporting).items()
    )
    assert all(lake.reporting in path for path in table.read().inputFiles())
    assert_matches_warehouse(table)

    table.warehouse.undo(2)
    table.warehouse.expire([day(0)])
    assert table.refresh() == []
    assert_matches_warehouse(table)


def test_failed_refresh_resumes_with_unwritten_dates(table, monkeypatch):
    def join_with_failure(sources, version):
        joined_df = ReportingTable.joined(table, sources, version)
        return (
            joined_df.filter("assert_true(media_id != 8) IS NULL")
            if day(2) in sources
            else joined_df
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="is not true"):
        patch.setattr(table, "joined", join_with_failure)
        table.refresh(dates_per_job=2)
    assert table.refresh() == [day(2)]
    assert_matches_warehouse(table)


def test_erasure_applies_to_all_stored_partitions(spark, lake, table):
    table.refresh()
    table.warehouse.expire([day(0)])
    erase_media(spark, lake, [1])
    assert collect_sorted_rows(table.files.read().select("media_id").distinct()) == [
        (n,) for n in range(9) if n != 1
    ]
    assert table.refresh() == []
    assert_matches_warehouse(table)
