"""Tests comparing the change feed between two versions with a full table diff."""

import re
from collections import Counter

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
from viewmill.plans.curate.job import load_writes, patch_writes
from viewmill.plans.history.feed import get_row_changes
from viewmill.schemas import DATE_COLUMN, DIM_TABLE, FACT_TABLE
from viewmill.sources.added_columns import AddedColumn
from viewmill.sources.lake import Lake
from viewmill.sources.warehouse import Warehouse

MEDIA_IDS = (1, 2, 3, 10, 11, 12, 13, None)


@pytest.fixture(scope="module")
def lake(tmp_path_factory) -> Lake:
    return Lake(str(tmp_path_factory.mktemp("lake")))


@pytest.fixture(scope="module")
def warehouse(spark, lake) -> Warehouse:
    """Return a warehouse with versions 1 to 6: a load, a patch, a compaction, a rerun, an expiry and a new column."""
    warehouse = Warehouse(spark, lake.warehouse)
    rows = [
        make_snapshot_row(date, n, plays=5, media_name="write 1")
        for date in range(3)
        for n in MEDIA_IDS
    ]
    warehouse.load(*create_curated_dfs(spark, rows, rows + rows[:: len(MEDIA_IDS)]))
    patch_writes(
        create_df(spark, "raw_envelopes", [envelope(1, 0, n, 7) for n in (1, 4, None)]),
        lake.warehouse,
    )
    warehouse.compact()
    load_writes(
        create_df(spark, "raw_envelopes", [envelope(1, 1, 1, 5), envelope(1, 1, 2, 5)]),
        warehouse,
        "rerun",
    )
    warehouse.expire([day(2)])
    warehouse.add_columns([AddedColumn.parse("section:section:string")])
    return warehouse


def read_fact_version(warehouse: Warehouse, version_number: int) -> Counter:
    return Counter(
        collect_sorted_rows(
            warehouse.read(FACT_TABLE, version=warehouse.version(version_number)).drop(
                "load_timestamp"
            )
        )
    )


@pytest.mark.parametrize(
    ("since", "until"), [(0, 2), (1, 2), (2, 3), (3, 4), (5, 1), (5, 6)]
)
def test_change_feed_matches_full_table_diff(warehouse, since, until):
    expected = read_fact_version(warehouse, until)
    expected.subtract(read_fact_version(warehouse, since))
    actual = {
        row[:-1]: row[-1]
        for row in collect_sorted_rows(
            get_row_changes(warehouse, FACT_TABLE, since, until)
        )
    }
    assert actual == {
        row: count_delta for row, count_delta in expected.items() if count_delta
    }


def test_change_feed_reads_only_patched_partition_and_shuffles_only_patched_media(
    warehouse, capsys
):
    changes_df = get_row_changes(warehouse, FACT_TABLE, 1, 2)
    assert {
        path.split("/")[-2] for path in changes_df.inputFiles() if DATE_COLUMN in path
    } == {f"{DATE_COLUMN}={day(0)}"}
    changes_df.explain()
    assert re.search(
        r"Window .*Exchange hashpartitioning.*BroadcastHashJoin .*LeftSemi",
        capsys.readouterr().out,
        re.S,
    )
    expected = [(1, 5, -2), (1, 7, 1), (4, 7, 1), (None, 5, -1), (None, 7, 1)]
    assert collect_sorted_rows(changes_df, "media_id", "plays", "copies") == expected


def test_changes_command_reports_resume_version_and_includes_added_columns(
    spark, lake, warehouse, tmp_path
):
    assert (
        main(
            ["changes", "--lake", lake.root, "--since", "4", "--output", str(tmp_path)]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "versions"))) == [
        (4, 6)
    ]
    removed_df = spark.read.parquet(str(tmp_path / DIM_TABLE))
    assert set(collect_sorted_rows(removed_df, DATE_COLUMN, "section", "copies")) == {
        (day(2), None, -1)
    }
