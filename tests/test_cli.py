"""End-to-end CLI tests, from ingesting a recording to generating reports."""

import json

import pytest

from tests.tables import day, envelope, create_df, collect_sorted_rows
from viewmill.cli import main
from viewmill.plans.dashboard.queries import api_to_dashboard
from viewmill.plans.curate.job import curate_writes
from viewmill.plans.ingest.envelopes import serialise_envelopes
from viewmill.registry import discover_queries
from viewmill.sources.catalog import new_scratch_database_name
from viewmill.sources.raw_zone import raw_write, scan_lines
from viewmill.sources.tables import read_table


def test_cli_builds_and_queries_lake_end_to_end(spark, awkward_dir, lake, tmp_path):
    def run_and_read(output_name, *args, expected_exit_code=0):
        output_dir = tmp_path / f"output-{len(list(tmp_path.iterdir()))}"
        assert main([*args, "--output", str(output_dir)]) == expected_exit_code
        return spark.read.parquet(str(output_dir / output_name))

    date, *metrics = collect_sorted_rows(api_to_dashboard(spark, awkward_dir))[-1]
    runs_df = run_and_read(
        "runs",
        "ingest",
        "--lake",
        lake.root,
        "--recording",
        awkward_dir,
        expected_exit_code=1,
    )
    assert {status for (status,) in collect_sorted_rows(runs_df, "status")} == {
        "SUCCESS",
        "FAILED",
    }
    assert run_and_read("counts", "curate", "--lake", lake.root).count() == 2

    assert collect_sorted_rows(
        run_and_read("key_metrics", "dashboard", "--lake", lake.root)
    ) == [pytest.approx(tuple(metrics))]
    assert collect_sorted_rows(
        run_and_read("key_metrics", "query", "key_metrics", "--data", lake.root)
    )[0][:2] == (date, metrics[0])
    query = "SELECT count(*) + :extra AS n FROM dim_media"
    params = json.dumps({"extra": 1})
    assert collect_sorted_rows(
        run_and_read("result", "sql", query, "--values", params, "--lake", lake.root)
    ) == [(metrics[0] + 1,)]
    state_dir = str(tmp_path / "state")
    streamed_df = run_and_read(
        "daily-metrics",
        "stream",
        "daily-metrics",
        "--data",
        lake.root,
        "--state",
        state_dir,
    )
    assert collect_sorted_rows(streamed_df)[-1][:3] == (date, *metrics[:2])

    database = new_scratch_database_name()
    query = f"SELECT count(DISTINCT execution_date) FROM {database}.fact_engagement"
    assert collect_sorted_rows(
        run_and_read(
            "result", "sql", query, "--database", database, "--lake", lake.root
        )
    ) == [(2,)]
    assert main(["publish", "--lake", lake.root, "--database", database]) == 0
    retention_df = run_and_read(
        "dates", "retention", "--database", database, "--whole-days", "1"
    )
    assert [
        is_retained
        for _, is_retained in collect_sorted_rows(
            retention_df, "execution_date", "kept"
        )
    ] == [True, True]


def test_migrates_and_curates_file_per_media_layout(spark, lake, tmp_path):
    file = tmp_path / "old" / "execution_date=2025-10-28" / "media_id=7" / "data.json"
    file.parent.mkdir(parents=True)
    file.write_text(
        json.dumps({"media_id": 7, "name": "Übersicht"}, indent=2, ensure_ascii=False),
        encoding="utf-8",
    )
    assert main(["migrate", "--lake", lake.root, "--raw", str(tmp_path / "old")]) == 0
    assert main(["curate", "--lake", lake.root, "--new-files"]) == 0
    assert collect_sorted_rows(
        read_table(spark, lake.root, "dim_media"), "media_id", "title"
    ) == [(7, "Übersicht")]


def test_migration_into_existing_partition_is_idempotent(spark, lake, tmp_path):
    ingested = [envelope(1, 0, media_id, plays=1) for media_id in (5, 7)]
    raw_write(
        serialise_envelopes(create_df(spark, "raw_envelopes", ingested)), lake.raw
    )
    for partition_value in ("99", "stray"):
        file = (
            tmp_path
            / "old"
            / f"execution_date={day(0)}"
            / f"media_id={partition_value}"
            / "data.json"
        )
        file.parent.mkdir(parents=True)
        file.write_text(json.dumps({"media_id": 99}, indent=2))
    for _ in range(2):
        assert (
            main(["migrate", "--lake", lake.root, "--raw", str(tmp_path / "old")]) == 0
        )
    assert collect_sorted_rows(scan_lines(spark, lake.raw), "media_id") == [
        (5,),
        (7,),
        (99,),
        (99,),
    ]


def test_expired_dates_are_hidden_from_readers_until_curated_again(spark, lake):
    envelopes_df = create_df(
        spark, "raw_envelopes", [envelope(n, n, 1, plays=n) for n in (0, 1, 50)]
    )
    curate_writes(envelopes_df, lake.warehouse)
    database = new_scratch_database_name()
    for command in (
        ["publish", "--lake", lake.root],
        ["retention"],
        ["publish", "--lake", lake.root],
    ):
        assert main([*command, "--database", database]) == 0
    for df in (
        spark.table(f"{database}.dim_media"),
        read_table(spark, lake.root, "fact_engagement"),
    ):
        assert collect_sorted_rows(df, "execution_date") == [(day(1),), (day(50),)]
    curate_writes(envelopes_df, lake.warehouse)
    assert read_table(spark, lake.root, "dim_media").count() == 3


def test_incremental_curate_exits_nonzero_when_a_date_fails(spark, lake):
    raw_write(
        spark.sql(f"SELECT 'made-up junk' AS line, '{day(0)}' AS execution_date"),
        lake.raw,
    )
    assert main(["curate", "--lake", lake.root, "--new-files"]) == 1


def test_failed_commands_exit_nonzero(spark, lake, tmp_path):
    assert main(["curate", "--lake", lake.root, "--date", "2025-01-01"]) == 1
    missing_token_args = [
        "--host",
        "https://host.invalid",
        "--token-file",
        str(tmp_path / "missing"),
    ]
    assert main(["daily", "--lake", lake.root, *missing_token_args]) == 1
    with pytest.raises(SystemExit):
        main(["curate", "--lake", lake.root, "--date", "yesterday"])


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys() and all(
        descriptions.values()
    )
