"""Tests for ingesting a bulk export and reconciling the lake against it. Valid and malformed entries are synthetic."""

import json

from tests.tables import day, envelope, create_df, collect_sorted_rows, write_tables
from viewmill.cli import main
from viewmill.plans.ingest.envelopes import serialise_envelopes
from viewmill.plans.ingest.job import ingest
from viewmill.sources.export import build_export_pull
from viewmill.sources.ledger import ledger_messages_table, ledger_runs_table
from viewmill.sources.raw_zone import raw_write, read_latest_envelopes


def entry(
    page_no: int, entry_id: int, media: dict | str, plays: int | None = None
) -> dict:
    row = {
        "page_no": page_no,
        "entry_id": entry_id,
        "media": media if isinstance(media, str) else json.dumps(media),
    }
    if plays is None:
        return row
    return row | {
        "media_ref": str(media["id"]),
        "stats_status": 200,
        "stats_body": f'{{"play_count": {plays}}}',
    }


def test_export_is_ingested_in_list_order_and_malformed_entries_are_logged(
    spark, lake, tmp_path
):
    entries = [
        entry(1, 50, {"id": 1, "name": "first"}, 10),
        entry(1, 2**40, '{"id": 3'),
        entry(1, 60, {"id": 2}),
        entry(2, 7, {"id": 1, "name": "listed again"}),
    ]
    export_path = (
        f"{write_tables(tmp_path, host_catalogue=entries)}/host_catalogue.parquet"
    )
    assert (
        main(["ingest", "--lake", lake.root, "--export", export_path, "--date", day(3)])
        == 0
    )

    ingested_rows = collect_sorted_rows(
        read_latest_envelopes(spark, lake.raw),
        "execution_date",
        "media_id",
        "name",
        "stats.play_count",
    )
    assert ingested_rows == [
        (day(3), 1, "listed again", 10),
        (day(3), 2, "unknown", None),
    ]
    assert collect_sorted_rows(
        ledger_runs_table(spark, lake.ledger).read(), "status", "error_count"
    ) == [("SUCCESS", 1)]
    assert collect_sorted_rows(
        ledger_messages_table(spark, lake.ledger).read(), "page_no", "position"
    ) == [(1, 3)]


def test_empty_export_fails_ingest_run(spark, lake):
    runs_df = ingest(
        build_export_pull(create_df(spark, "host_catalogue", [])), lake.raw
    )
    assert collect_sorted_rows(runs_df, "status", "cause") == [("FAILED", "no_page")]


def test_sync_report_classifies_each_drift_type(spark, lake, tmp_path):
    envelopes = [
        envelope(1, 0, media_id, 10, status="ready", hashed_id=f"h{media_id}")
        for media_id in (1, 2, 3, 4)
    ]
    envelopes.append(envelope(2, 1, 1, None, status="ready"))
    raw_write(
        serialise_envelopes(create_df(spark, "raw_envelopes", envelopes)), lake.raw
    )
    entries = [
        entry(1, 1, {"id": 1, "name": "write 2", "status": "ready"}, 14),
        entry(
            1, 2, {"id": 2, "name": "renamed", "status": "ready", "project": {"id": 9}}
        ),
        entry(1, 3, {"id": "3", "hashed_id": "h3"}),
        entry(1, 5, {"id": 5}, 1),
    ]
    export_path = (
        f"{write_tables(tmp_path, host_catalogue=entries)}/host_catalogue.parquet"
    )
    assert (
        main(
            [
                "sync",
                "--lake",
                lake.root,
                "--export",
                export_path,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out" / "sync"))) == [
        (1, "in_step", None, day(1), 4),
        (2, "edited", "title,project_id", day(0), None),
        (3, "id_lost", None, day(0), None),
        (4, "delisted", None, day(0), None),
        (5, "not_ingested", None, None, None),
    ]
