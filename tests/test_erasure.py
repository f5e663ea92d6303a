"""Tests for erasing media from every file in a lake, including crash recovery. The malformed line is synthetic."""

import json
from collections import Counter
from pathlib import Path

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
from viewmill.cli import main
from viewmill.operators.snapshots import media_engagement
from viewmill.plans.curate.job import curate, patch_writes
from viewmill.plans.history.erasure import erase_media
from viewmill.plans.ingest.envelopes import serialise_envelopes
from viewmill.schemas import DATE_COLUMN, DIM_TABLE, FACT_TABLE
from viewmill.sources import scratch
from viewmill.sources.partitioned import MergedTable
from viewmill.sources.raw_zone import raw_write
from viewmill.sources.warehouse import Draft, Warehouse

ERASED_MEDIA_ID = 7
EDGE_CASE_LINES = [
    '{"media_id": 7, "stats": {"play_count": 5.0}}',
    '{"media_id":"7",  "extra": [1e-7, "é"]}',
    "cut off {",
]


def land(spark, lake, *envelopes: dict) -> None:
    raw_write(
        serialise_envelopes(create_df(spark, "raw_envelopes", list(envelopes))),
        lake.raw,
    )


@pytest.fixture
def warehouse(spark, lake) -> Warehouse:
    """Return a warehouse where the media to erase shares day 0 with others, is absent on day 1 and alone on day 2."""
    first_day_envelopes = [
        envelope(n, 0, media_id, n)
        for n, media_id in enumerate([ERASED_MEDIA_ID, ERASED_MEDIA_ID, 8, None])
    ]
    land(
        spark,
        lake,
        *first_day_envelopes,
        first_day_envelopes[2],
        envelope(5, 1, 8, 5),
        envelope(6, 2, ERASED_MEDIA_ID, 6),
    )
    (Path(lake.raw) / f"{DATE_COLUMN}={day(0)}" / "part-odd.txt").write_text(
        "\n".join(EDGE_CASE_LINES), encoding="utf-8"
    )
    curate(spark, lake)
    return Warehouse(spark, lake.warehouse)


def read_stored_rows(lake) -> Counter:
    """Count the rows in all visible raw zone and warehouse data files, keyed by (media ID, directory, row)."""
    rows = Counter()
    for path in map(Path, get_file_mtimes(lake.raw) | get_file_mtimes(lake.warehouse)):
        if "_merges" in path.parts:
            continue
        if path.suffix == ".parquet":
            rows.update(
                (row["media_id"], path.parent, repr(row))
                for row in pq.ParquetFile(path).read().to_pylist()
            )
        else:
            lines = path.read_text(encoding="utf-8").splitlines()
            rows.update(
                (line[0] == "{" and json.loads(line)["media_id"], path.parent, line)
                for line in lines
            )
    return rows


def exclude_erased_rows(rows: Counter) -> Counter:
    return Counter(
        {row: count for row, count in rows.items() if row[0] != ERASED_MEDIA_ID}
    )


def test_erasure_removes_media_from_all_versions_and_preserves_other_rows(
    spark, lake, warehouse
):
    curate(spark, lake, day(2))
    patch_writes(
        create_df(spark, "raw_envelopes", [envelope(9, 0, ERASED_MEDIA_ID, 9)]),
        lake.warehouse,
    )
    Draft(warehouse, "stopped").replace(
        {
            FACT_TABLE: create_df(
                spark,
                FACT_TABLE,
                [make_snapshot_row(5, n) for n in (ERASED_MEDIA_ID, 8, 8)],
            )
        }
    )
    rows_before = read_stored_rows(lake)
    unaffected_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(lake.root).items()
        if day(1) in path
    }

    curated_counts = [(day(0), 3, 1, 2, 1), (day(1), 1, 0, 1, 1), (day(2), 1, 1, 0, 0)]
    assert collect_sorted_rows(
        erase_media(spark, lake, [ERASED_MEDIA_ID, ERASED_MEDIA_ID, 2**40])
    ) == [
        *(
            (table, *counts)
            for table in (DIM_TABLE, FACT_TABLE)
            for counts in curated_counts
        ),
        *(
            ("raw_envelopes", *counts)
            for counts in [(day(0), 8, 1, 5, 1), *curated_counts[1:]]
        ),
    ]
    assert read_stored_rows(lake) == exclude_erased_rows(rows_before) != rows_before
    assert (
        len(unaffected_mtimes) == 3
        and unaffected_mtimes.items() <= get_file_mtimes(lake.root).items()
    )
    assert not [path for path in get_file_mtimes(lake.root) if "_merges" in path]

    assert warehouse.version().latest_date == warehouse.undo(2).latest_date == day(1)
    curate(spark, lake)
    for version in (warehouse.version(1), warehouse.version()):
        assert collect_sorted_rows(
            warehouse.read(DIM_TABLE, version=version), "media_id"
        ) == [(8,), (8,), (None,)]


def test_erasure_is_noop_for_empty_list_or_already_erased_ids(
    spark, lake, warehouse, tmp_path
):
    (tmp_path / "ids").write_text(f"{ERASED_MEDIA_ID}\n")
    assert (
        main(["erase", "--lake", lake.root, "--ids-file", str(tmp_path / "ids")]) == 0
    )
    state_before = get_file_mtimes(lake.root), warehouse.version()
    for ids in ([], [ERASED_MEDIA_ID]):
        assert (
            erase_media(spark, lake, ids)
            .filter("erased_media > 0 OR rows_after != rows_before")
            .isEmpty()
        )
    assert (get_file_mtimes(lake.root), warehouse.version()) == state_before


def test_another_process_recovers_interrupted_erasure_with_missing_partitions(
    spark, lake, warehouse, tmp_path, monkeypatch, caplog
):
    def drop_partition_and_fail(table, _df):
        partition_dir = (
            Path(table.root.removeprefix("file:")) / f"{DATE_COLUMN}={day(0)}"
        )
        partition_dir.rename(tmp_path / f"lost-{id(table)}")
        raise InterruptedError

    rows_before = read_stored_rows(lake)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(scratch, "_OWN_NAME", "viewmill-of-another-process")
        patch.setattr(MergedTable, "replace", drop_partition_and_fail)
        erase_media(spark, lake, [ERASED_MEDIA_ID])

    land(spark, lake, envelope(20, 0, 9, 1))
    erase_media(spark, lake, [ERASED_MEDIA_ID])
    rows_after = read_stored_rows(lake)
    assert exclude_erased_rows(rows_before) <= rows_after and [
        row[0] for row in rows_after - exclude_erased_rows(rows_before)
    ] == [9]
    assert (
        warehouse.version().latest_date == day(1)
        and caplog.text.count("left by a stopped run") == 3
    )


def test_rewritten_partitions_preserve_bucketing(spark, lake, plan_of):
    rows = [make_snapshot_row(0, n) for n in range(100)]
    warehouse = Warehouse(spark, lake.warehouse, rows_per_bucket=30)
    warehouse.load(*create_curated_dfs(spark, rows, rows[20:]))
    erase_media(spark, lake, spark.range(10).toDF("media_id"))
    joined_df = media_engagement(*warehouse.read_both([day(0)]))
    assert (
        "Exchange" not in plan_of(joined_df)
        and joined_df.count() == 80
        and warehouse.read(DIM_TABLE).count() == 90
    )


def test_erasure_rejects_file_per_media_layout(spark, lake):
    (Path(lake.raw) / f"{DATE_COLUMN}={day(0)}" / "media_id=7").mkdir(parents=True)
    with pytest.raises(ValueError, match="migrate"):
        erase_media(spark, lake, [ERASED_MEDIA_ID])
