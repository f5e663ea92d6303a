"""Tests for the curate job and raw zone maintenance. The malformed files are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.tables import (
    NOON,
    day,
    envelope,
    get_file_mtimes,
    create_df,
    collect_sorted_rows,
)
from viewmill.plans.curate.job import NoRecordsError, curate, curate_writes
from viewmill.plans.curate.zone import compact, migrate_layout
from viewmill.plans.ingest.envelopes import serialise_envelopes
from viewmill.plans.quality.raw_files import quarantine_files
from viewmill.schemas import CURATED_SCHEMAS, FACT_TABLE
from viewmill.sources import warehouse
from viewmill.sources.bucketed import BucketedTable
from viewmill.sources.raw_zone import (
    FILES_LAYOUT,
    LINES_LAYOUT,
    raw_lines_table,
    read_raw_files,
    scan_raw_zone,
    raw_write,
)
from viewmill.sources.warehouse import read_warehouse


def document(media_id, plays=1, at="02:00:00", **fields):
    info = {
        "id": media_id,
        "type": "Video",
        "project": {"id": 7, "name": "Docs"},
        "progress": 1.0,
    }
    content = {
        "media_id": media_id,
        "name": "Intro",
        "media_info": info,
        "stats": {"play_count": plays},
    }
    return {**content, "ingestion_timestamp": f"2025-09-01T{at}", **fields}


def write_files(root, files):
    for (date, partition_value), content in files.items():
        path = (
            Path(root)
            / f"execution_date={day(date)}"
            / f"media_id={partition_value}"
            / "data.json"
        )
        path.parent.mkdir(parents=True)
        path.write_text(
            content if isinstance(content, str) else json.dumps(content, indent=2),
            encoding="utf-8",
        )


TWO_DAY_FILES = {
    (0, 1): document(1, plays=5),
    (0, "1 copy+50%"): document(1, plays=9, at="03:00:00", name="Copy"),
    (0, "unknown"): document("unknown", plays=2, name="No id"),
    (0, 4): '{\n  "media_id": 4,',
    (1, 1): "[]",
}


def test_curate_parses_multiline_json_and_quarantines_malformed_files(spark, lake):
    write_files(lake.raw, TWO_DAY_FILES)
    (
        Path(lake.raw) / f"execution_date={day(0)}" / "media_id=1" / "data.json.bak"
    ).write_text("{}")
    for _ in range(2):
        report_df = curate(spark, lake, layout=FILES_LAYOUT, now=NOON)

    assert collect_sorted_rows(report_df) == [
        (day(0), 3, 1, 2, 3, "SUCCESS"),
        (day(1), 0, 1, 0, 0, "FAILED"),
    ]
    dim_df, fact_df = read_warehouse(spark, lake.warehouse)
    assert collect_sorted_rows(dim_df, "media_id", "title", "project_name") == [
        (1, "Copy", "Docs"),
        (None, "No id", "Docs"),
    ]
    assert collect_sorted_rows(fact_df, "media_id", "plays") == [
        (1, 5),
        (1, 9),
        (None, 2),
    ]
    assert all(
        df.filter(F.col("load_timestamp") != F.lit(NOON)).isEmpty()
        for df in (dim_df, fact_df)
    )
    quarantined_df = spark.read.parquet(f"{lake.quarantine}/documents")
    truncated_file = f"execution_date={day(0)}/media_id=4/data.json"
    assert collect_sorted_rows(quarantined_df, "path", "content") == [
        (truncated_file, TWO_DAY_FILES[0, 4])
    ]


@pytest.mark.parametrize("date", [day(1), day(2)])
def test_date_without_records_fails_before_writing(spark, lake, date):
    write_files(lake.raw, TWO_DAY_FILES)
    with pytest.raises(NoRecordsError, match=date):
        curate(spark, lake, date, FILES_LAYOUT)
    assert [path.name for path in Path(lake.root).iterdir()] == ["raw"]


def test_curating_one_date_from_json_lines_keeps_latest_records_and_other_partitions(
    spark, lake
):
    def write_envelopes(*envelopes):
        raw_write(
            serialise_envelopes(create_df(spark, "raw_envelopes", list(envelopes))),
            lake.raw,
        )

    def get_first_day_mtimes():
        return {
            path: mtime
            for path, mtime in get_file_mtimes(lake.warehouse).items()
            if day(0) in path
        }

    write_envelopes(envelope(1, 0, 1, 5), envelope(2, 1, 1, 6), envelope(3, 1, 2, 7))
    curate(spark, lake)
    mtimes_before = get_first_day_mtimes()
    write_envelopes(
        envelope(4, 1, 1, None, at="09:00:00"), envelope(5, 0, 1, 99, at="09:00:00")
    )
    (Path(lake.raw) / f"execution_date={day(1)}" / "cut-off.txt").write_text(
        '{"media_id": 3, "na\n'
    )

    assert collect_sorted_rows(curate(spark, lake, day(1))) == [
        (day(1), 3, 1, 2, 2, "SUCCESS")
    ]
    _, fact_df = read_warehouse(spark, lake.warehouse)
    assert collect_sorted_rows(fact_df, "execution_date", "media_id", "plays") == [
        (day(0), 1, 5),
        (day(1), 1, None),
        (day(1), 2, 7),
    ]
    assert len(mtimes_before) == 2 and get_first_day_mtimes() == mtimes_before


def test_rerun_completes_partially_written_date(spark, lake, monkeypatch):
    envelopes_df = create_df(
        spark, "raw_envelopes", [envelope(1, 0, 1, 5), envelope(2, 0, None, 1)]
    )
    original_create = BucketedTable.create

    def fail_on_fact_table(table, df, dates):
        if FACT_TABLE in table.root:
            raise InterruptedError
        return original_create(table, df, dates)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BucketedTable, "create", fail_on_fact_table)
        curate_writes(envelopes_df, lake.warehouse)
    assert warehouse.latest_stored_date(spark, lake.warehouse) is None

    assert curate_writes(envelopes_df, lake.warehouse) == [day(0)]
    assert [
        warehouse.scan_curated(spark, lake.warehouse, table).count()
        for table in CURATED_SCHEMAS
    ] == [2, 2]


def test_empty_raw_zone_fails_before_writing(spark, lake):
    with pytest.raises(NoRecordsError):
        curate_writes(create_df(spark, "raw_envelopes", []), lake.warehouse)
    assert not Path(lake.root).exists()


def test_compaction_keeps_latest_envelopes_intact_and_is_idempotent(spark, tmp_path):
    latest_envelopes = [
        envelope(2, 0, 1, None, status="ready", project={"id": 7}),
        envelope(4, 0, None, 3, at="02:00:00.000001"),
    ]
    superseded_envelopes = [envelope(1, 0, 1, 5), envelope(9, 0, None, 8)]
    compacted_df = compact(
        create_df(spark, "raw_envelopes", superseded_envelopes + latest_envelopes * 2),
        str(tmp_path / "once"),
    )
    recompacted_df = compact(compacted_df, str(tmp_path / "twice"))
    assert (
        collect_sorted_rows(compacted_df)
        == collect_sorted_rows(recompacted_df)
        == collect_sorted_rows(create_df(spark, "raw_envelopes", latest_envelopes))
    )


def test_migration_preserves_all_fields_and_is_idempotent(spark, lake, tmp_path):
    edge_case_document = document(
        2,
        plays=5.0,
        name="a\n  b\u2028🎬",
        extra={"deep": [None, 1e-7, "  "]},
        stats=[],
    )
    files = {**TWO_DAY_FILES, (0, 2): edge_case_document}
    write_files(tmp_path / "old", files)
    for _ in range(2):
        rejected_df = migrate_layout(
            read_raw_files(spark, str(tmp_path / "old")), lake.raw, lake.quarantine
        )

    lines = [
        line
        for (line,) in collect_sorted_rows(
            raw_lines_table(spark, lake.raw).read(), "line"
        )
    ]
    documents = [content for content in files.values() if isinstance(content, dict)]
    assert sorted(json.dumps(json.loads(line)) for line in lines) == sorted(
        map(json.dumps, documents)
    )
    assert len(get_file_mtimes(lake.raw)) == 1
    assert collect_sorted_rows(rejected_df, "reason") == [("not_an_object",)] * 2

    def read_valid_envelopes(root, layout):
        valid_df = scan_raw_zone(spark, root, layout=layout).filter(~F.col("rejected"))
        return sorted(
            valid_df.select("execution_date", "media_id", "name", "media_info", "stats")
            .toJSON()
            .collect()
        )

    assert read_valid_envelopes(lake.raw, LINES_LAYOUT) == read_valid_envelopes(
        str(tmp_path / "old"), FILES_LAYOUT
    )


def test_zero_byte_file_is_counted_and_quarantined(spark, lake, tmp_path):
    write_files(lake.raw, {(0, 1): document(1), (0, "2 +50%"): "", (1, 3): ""})
    empty_files = [
        f"execution_date={day(0)}/media_id=2 +50%/data.json",
        f"execution_date={day(1)}/media_id=3/data.json",
    ]
    report_df = curate(spark, lake, layout=FILES_LAYOUT)
    assert collect_sorted_rows(report_df) == [
        (day(0), 1, 1, 1, 1, "SUCCESS"),
        (day(1), 0, 1, 0, 0, "FAILED"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{lake.quarantine}/documents"), "path", "content"
    ) == [(empty_files[0], "")]
    quarantined_df = quarantine_files(
        read_raw_files(spark, lake.raw), str(tmp_path / "faulty")
    )
    assert collect_sorted_rows(quarantined_df, "path", "reason", "content_bytes") == [
        (path, "empty", 0) for path in empty_files
    ]
    assert collect_sorted_rows(read_raw_files(spark, lake.raw, [day(1)])) == [
        (empty_files[1], "")
    ]
