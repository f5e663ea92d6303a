"""Tests that the blocklist excludes erased media from ingestion and migration. The host entries are synthetic."""

import json

import pytest

from tests.tables import (
    create_curated_dfs,
    day,
    get_file_mtimes,
    collect_sorted_rows,
    make_snapshot_row,
    write_tables,
)
from viewmill.cli import main
from viewmill.schemas import CURATED_SCHEMAS, DATE_COLUMN, DIM_TABLE
from viewmill.sources.barred import MediaBlocklist
from viewmill.sources.ledger import ledger_runs_table
from viewmill.sources.raw_zone import scan_lines
from viewmill.sources.warehouse import Warehouse

ERASED_MEDIA_ID = 7


def ids(spark, start: int, end: int):
    return spark.range(start, end, 1, 1).toDF("media_id")


@pytest.fixture
def barred(spark, lake) -> MediaBlocklist:
    blocklist = MediaBlocklist(spark, lake.barred)
    blocklist.add(ids(spark, ERASED_MEDIA_ID, ERASED_MEDIA_ID + 1))
    return blocklist


def write_catalogue_export(output_dir, *media_ids: int | None) -> str:
    entries = [
        {"page_no": 1, "entry_id": n, "media": json.dumps({"id": media_id})}
        for n, media_id in enumerate(media_ids)
    ]
    return f"{write_tables(output_dir, host_catalogue=entries)}/host_catalogue.parquet"


def test_ingest_skips_erased_media_until_readmitted(spark, lake, tmp_path):
    ingest_args = [
        "--lake",
        lake.root,
        "--export",
        write_catalogue_export(tmp_path, ERASED_MEDIA_ID, 8, None, ERASED_MEDIA_ID),
    ]
    assert main(["erase", "--lake", lake.root, "--ids", str(ERASED_MEDIA_ID)]) == 0
    assert main(["daily", *ingest_args, "--date", day(0)]) == 0
    assert collect_sorted_rows(
        Warehouse(spark, lake.warehouse).read(DIM_TABLE), "media_id"
    ) == [(8,), (None,)]
    assert collect_sorted_rows(
        ledger_runs_table(spark, lake.ledger).read(), "records_ingested", "error_count"
    ) == [(2, 0)]

    assert main(["readmit", "--lake", lake.root, "--ids", str(ERASED_MEDIA_ID)]) == 0
    assert main(["ingest", *ingest_args, "--date", day(1)]) == 0
    assert collect_sorted_rows(
        scan_lines(spark, lake.raw).filter(f"media_id = {ERASED_MEDIA_ID}"), DATE_COLUMN
    ) == [(day(1),)]


def test_ingest_of_only_blocklisted_media_succeeds_and_writes_no_raw_files(
    lake, barred, tmp_path
):
    assert (
        main(
            [
                "ingest",
                "--lake",
                lake.root,
                "--export",
                write_catalogue_export(tmp_path, ERASED_MEDIA_ID),
            ]
        )
        == 0
    )
    assert not get_file_mtimes(lake.raw)


def test_raw_and_curated_migrations_skip_blocklisted_media(
    spark, lake, barred, tmp_path
):
    legacy_root = tmp_path / "old"
    rows = [make_snapshot_row(0, n) for n in (ERASED_MEDIA_ID, 8, None)]
    for media_id in (ERASED_MEDIA_ID, 8):
        file = (
            legacy_root
            / "raw"
            / f"{DATE_COLUMN}={day(0)}"
            / f"media_id={media_id}"
            / "data.json"
        )
        file.parent.mkdir(parents=True)
        file.write_text(json.dumps({"media_id": media_id}, indent=2))
    for table, df in zip(CURATED_SCHEMAS, create_curated_dfs(spark, rows, rows)):
        df.write.parquet(
            str(legacy_root / "curated" / f"{DATE_COLUMN}={day(0)}" / table)
        )

    assert (
        main(
            [
                "migrate",
                "--lake",
                lake.root,
                "--raw",
                str(legacy_root / "raw"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert (
        main(
            ["migrate", "--lake", lake.root, "--curated", str(legacy_root / "curated")]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "left_out")), "reason"
    ) == [("barred",)]
    assert collect_sorted_rows(scan_lines(spark, lake.raw), "media_id") == [(8,)]
    for table in Warehouse(spark, lake.warehouse).read_both():
        assert collect_sorted_rows(table, "media_id") == [(8,), (None,)]


def test_blocklist_updates_are_idempotent_and_last_write_wins(spark, lake, barred):
    for update_blocklist, ids_df in [
        (barred.add, ids(spark, 5, 9)),
        (barred.lift, ids(spark, 7, 12)),
    ]:
        update_blocklist(ids_df)
        mtimes_before = get_file_mtimes(lake.barred)
        update_blocklist(ids_df)
        assert get_file_mtimes(lake.barred) == mtimes_before
    barred.add(ids(spark, 8, 10))
    assert collect_sorted_rows(barred.ids()) == [(5,), (6,), (8,), (9,)]
