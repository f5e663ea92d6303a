"""Tests for withholding the dates of a load that fail its audit."""

import json
from dataclasses import asdict

import pytest

from tests.tables import (
    create_curated_dfs,
    day,
    envelope,
    create_df,
    collect_sorted_rows,
    make_snapshot_row,
)
from viewmill.cli import main
from viewmill.plans.history.audit import LoadAuditor
from viewmill.plans.ingest.envelopes import serialise_envelopes
from viewmill.schemas import DATE_COLUMN, DIM_TABLE, FACT_TABLE
from viewmill.sources.raw_zone import raw_write
from viewmill.sources.versions import Version
from viewmill.sources.warehouse import Warehouse


def snapshots(spark, plays_by_date: dict[int, list[int | None]]):
    rows = [
        make_snapshot_row(date, n, plays=plays)
        for date, play_counts in plays_by_date.items()
        for n, plays in enumerate(play_counts)
    ]
    return create_curated_dfs(spark, rows, rows)


@pytest.fixture
def warehouse(spark, lake) -> Warehouse:
    """Return a warehouse of ten media, each with 10 plays on day 0 and 50 on day 9."""
    warehouse = Warehouse(spark, lake.warehouse)
    warehouse.load(*snapshots(spark, {0: [10] * 10, 9: [50] * 10}))
    return warehouse


def test_audit_withholds_failing_dates_and_passes_dates_at_thresholds(spark, warehouse):
    plays_by_date = {
        0: [11] * 7,
        1: [20] * 8,
        2: [20] * 7 + [None] * 3,
        3: [20] * 8 + [None] * 2,
        4: [20] * 8 + [9, 9],
        5: [20] * 8 + [51, 51],
        6: [20] * 8 + [9, 51],
        10: [49, None],
    }
    auditor = LoadAuditor()
    version = warehouse.load(*snapshots(spark, plays_by_date), gate=auditor)

    expected_failures = {
        0: "shrunk",
        2: "unmeasured",
        4: "behind",
        5: "ahead",
        10: "shrunk,unmeasured,behind",
    }
    assert (
        version.held
        == {day(date): reason for date, reason in expected_failures.items()}
        == warehouse.version().held
    )
    assert warehouse.history().filter("number = 2").first().held == version.held
    assert collect_sorted_rows(auditor.findings)[6] == (
        day(6),
        10,
        10,
        10,
        10,
        1,
        10,
        1,
        None,
    )
    assert (
        list(version.layers[DIM_TABLE])
        == list(version.layers[FACT_TABLE])
        == [day(date) for date in (0, 1, 3, 6, 9)]
    )
    assert (
        collect_sorted_rows(warehouse.read(FACT_TABLE, [day(0)]), "plays")
        == [(10,)] * 10
    )
    assert (
        len(warehouse.unused_folders(1)) == 2 * len(expected_failures)
        and not warehouse.undo(2).held
    )


def test_load_is_not_visible_during_audit_or_after_interrupted_audit(spark, warehouse):
    def interrupted_audit(
        audited_warehouse: Warehouse, published: Version, staged: Version
    ):
        assert (
            staged.latest_date == day(10) and audited_warehouse.version() == published
        )
        raise InterruptedError

    with pytest.raises(InterruptedError):
        warehouse.load(*snapshots(spark, {10: [60] * 10}), gate=interrupted_audit)
    assert warehouse.version().latest_date == day(9)


def test_withheld_date_fails_curate_job_until_rerun_without_audit(
    spark, lake, warehouse, tmp_path
):
    raw_write(
        serialise_envelopes(
            create_df(spark, "raw_envelopes", [envelope(1, 10, 1, 60)])
        ),
        lake.raw,
    )
    assert (
        main(
            [
                "curate",
                "--lake",
                lake.root,
                "--audit",
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    counts_df = spark.read.parquet(str(tmp_path / "out" / "counts"))
    assert collect_sorted_rows(
        counts_df, DATE_COLUMN, "raw_rows", "dim_rows", "status"
    ) == [(day(10), 1, 0, "FAILED")]
    assert warehouse.version().latest_date == day(9)
    assert main(
        ["curate", "--lake", lake.root]
    ) == 0 and warehouse.version().latest_date == day(10)


def test_legacy_log_entry_defaults_to_no_withheld_dates():
    entry = {
        name: value for name, value in asdict(Version(3)).items() if name != "held"
    }
    assert Version.from_json(json.dumps(entry)) == Version(3)
