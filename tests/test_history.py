"""Tests for the jobs that modify stored history."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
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
from viewmill.plans.history.current import CurrentMedia
from viewmill.plans.history.retention import apply_retention, find_expired_dates
from viewmill.plans.history.uploads import find_reupload_groups, build_reupload_edges
from viewmill.schemas import DIM_TABLE
from viewmill.sources.catalog import Catalog
from viewmill.sources.deltas import DeltaTable


def test_merge_ignores_backfills_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    current = CurrentMedia(spark, str(tmp_path))
    current.seed(
        create_df(
            spark,
            DIM_TABLE,
            [
                make_snapshot_row(5, n, title="stored", status="ready")
                for n in (1, 2, 3, None)
            ],
        )
    )
    same_day = envelope(1, 5, 1, 0)
    backfill = envelope(2, 4, 2, 0)
    new_media = envelope(3, 0, 4, 0)
    updates_df = create_df(
        spark, "raw_envelopes", [same_day, backfill, new_media, envelope(4, 9, None, 0)]
    )

    def interrupted_append(table, rows, original_append=DeltaTable.append):
        original_append(table, rows.filter("media_id < 4"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DeltaTable, "append", interrupted_append)
        current.merge(updates_df)

    assert collect_sorted_rows(
        current.merge(updates_df), "media_id", "execution_date", "title", "status"
    ) == [
        (1, day(5), "write 1", None),
        (2, day(5), "stored", "ready"),
        (3, day(5), "stored", "ready"),
        (4, day(0), "write 3", None),
    ]
    merged_df = current.merge(
        create_df(spark, "raw_envelopes", [envelope(5, 6, 3, 0), envelope(6, 6, 5, 0)])
    )
    actions = dict(collect_sorted_rows(merged_df, "media_id", "action"))
    assert actions == {1: "kept", 2: "kept", 3: "updated", 4: "kept", 5: "inserted"}


def test_merge_writes_only_upserted_rows(spark, tmp_path):
    current = CurrentMedia(spark, str(tmp_path))
    current.seed(
        create_df(spark, DIM_TABLE, [make_snapshot_row(5, n) for n in range(3000)])
    )
    mtimes_before = get_file_mtimes(tmp_path)
    merged_df = current.merge(
        create_df(
            spark, "raw_envelopes", [envelope(n, 6, n, 0) for n in range(2980, 3020)]
        )
    )
    assert collect_sorted_rows(merged_df.groupBy("action").count()) == [
        ("inserted", 20),
        ("kept", 2980),
        ("updated", 20),
    ]
    mtimes_after = get_file_mtimes(tmp_path)
    assert mtimes_before.items() <= mtimes_after.items()
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in mtimes_after.keys() - mtimes_before.keys()
        )
        == 40
    )


def test_retention_keeps_last_complete_date_of_each_old_week():
    dim_dates = {day(n) for n in range(47)}
    fact_dates = {day(n) for n in range(46)} - {day(6), *map(day, range(7, 14))}
    retained_dates = sorted(dim_dates - set(find_expired_dates(dim_dates, fact_dates)))
    assert retained_dates == [day(5), day(15), *map(day, range(16, 47))]
    assert find_expired_dates({day(0)}, {day(99)}) == []


def test_retention_completes_interrupted_run_without_rewriting_retained_files(spark):
    rows = [
        make_snapshot_row(date, media_id)
        for date in (0, 1, 2, 40)
        for media_id in (1, None)
    ]
    catalog = Catalog.of_copies(*create_curated_dfs(spark, rows, rows * 2))
    database_dir = urlparse(
        spark.catalog.getDatabase(catalog.database).locationUri
    ).path
    retained_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(database_dir).items()
        if day(2) in path or day(40) in path
    }
    spark.sql(
        f"ALTER TABLE {catalog.name(DIM_TABLE)} DROP PARTITION (execution_date = '{day(0)}')"
    )

    retained_rows = [(day(2), True, 2, 4, 2, 4), (day(40), True, 2, 4, 2, 4)]
    assert collect_sorted_rows(apply_retention(catalog)) == [
        (day(0), False, 0, 4, 0, 0),
        (day(1), False, 2, 4, 0, 0),
        *retained_rows,
    ]
    assert collect_sorted_rows(apply_retention(catalog)) == retained_rows
    assert get_file_mtimes(database_dir) == retained_mtimes


def test_reuploads_are_grouped_transitively_by_title_and_description(spark):
    linked_rows = [
        make_snapshot_row(
            0,
            n,
            duration_seconds=9.0,
            title=f"t{n // 2}",
            description=f"d{(n + 1) // 2}",
        )
        for n in range(40)
    ]
    unlinked_rows = [
        make_snapshot_row(0, 50, duration_seconds=9.5, title="t0"),
        make_snapshot_row(0, 51, duration_seconds=9.0, title="d1", description="t1"),
        *(make_snapshot_row(0, n, duration_seconds=9.0, title=" ") for n in (52, 53)),
    ]
    fact_rows = [
        make_snapshot_row(0, 7, plays=9),
        make_snapshot_row(1, 7, plays=4),
        make_snapshot_row(2, 7),
        make_snapshot_row(0, 8, plays=1),
    ]
    groups_df = find_reupload_groups(
        *create_curated_dfs(spark, linked_rows + unlinked_rows, fact_rows)
    )
    assert collect_sorted_rows(groups_df) == [
        (n, 0, 40, {7: 4, 8: 1}.get(n, 0), 5) for n in range(40)
    ]


def test_build_reupload_edges_emits_one_edge_per_duplicate(spark):
    duplicates = [
        make_snapshot_row(0, n, duration_seconds=9.0, title="Same") for n in range(300)
    ]
    assert build_reupload_edges(create_df(spark, DIM_TABLE, duplicates)).count() == 300
