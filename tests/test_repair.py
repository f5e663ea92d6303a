"""Test the repair of envelopes ingested without stats. The host, its responses and the token are fake."""

import json
from datetime import timedelta

import pytest

from tests.tables import (
    NOON,
    day,
    envelope,
    get_file_mtimes,
    create_df,
    collect_sorted_rows,
)
from viewmill.cli import main
from viewmill.plans.ingest.envelopes import serialise_envelopes
from viewmill.plans.ingest.repair import from_earlier_writes, from_host, repair_stats
from viewmill.plans.ingest.throttling import find_throttled_periods
from viewmill.schemas import FACT_TABLE
from viewmill.sources.host_api import HostApi
from viewmill.sources.raw_zone import raw_lines_table, raw_write, read_latest_envelopes
from viewmill.sources.tables import read_table


def land(spark, lake, *envelopes):
    raw_write(
        serialise_envelopes(create_df(spark, "raw_envelopes", list(envelopes))),
        lake.raw,
    )


def test_repair_fetches_only_missing_stats_for_one_date_and_falls_back_to_earlier_writes(
    spark, lake, tmp_path
):
    request_log = tmp_path / "requests"

    def transport(url, headers, timeout_seconds):
        media_id = int(url.rpartition("/")[2].removesuffix(".json"))
        with open(request_log, "a") as log_file:
            log_file.write(f"{media_id}\n")
        return {2: (200, '{\n "play_count": 20\n}'), 3: (404, None), 4: (200, "{}")}[
            media_id
        ]

    envelopes_without_stats = [
        envelope(2, 1, media_id, None, "03:00:00") for media_id in (2, 3, 4, None)
    ]
    land(
        spark,
        lake,
        envelope(1, 1, 1, 10),
        envelope(1, 1, 3, 30),
        envelope(0, 0, 2, None),
        *envelopes_without_stats,
    )
    sources = {
        "host": from_host(
            HostApi("https://host.invalid", transport=transport),
            lambda: "made-up",
            day(1),
        ),
        "earlier_write": from_earlier_writes(lake.raw),
    }
    outcomes = collect_sorted_rows(repair_stats(spark, lake.raw, sources))
    assert outcomes == [
        (day(0), 2, None),
        (day(1), 2, "host"),
        (day(1), 3, "earlier_write"),
        (day(1), 4, None),
    ]
    assert sorted(request_log.read_text().split()) == ["2", "3", "4"]
    latest_df = read_latest_envelopes(spark, lake.raw, [day(1)])
    assert collect_sorted_rows(latest_df, "media_id", "stats.play_count") == [
        (1, 10),
        (2, 20),
        (3, 30),
        (4, None),
        (None, None),
    ]


def test_repair_preserves_undeclared_fields_and_is_idempotent(spark, lake):
    media_info = {"id": 7, "tags": ["ü"], "duration": "12"}
    stats = {"play_count": 3, "visitors": 5.0, "actions": [{}]}
    envelopes = [
        {"media_id": 7, "name": "old", "media_info": {}, "stats": stats, "run_id": 1},
        {
            "media_id": 7,
            "name": "new",
            "media_info": media_info,
            "stats": {},
            "run_id": 2**62,
        },
    ]
    raw_write(
        spark.createDataFrame(
            [(json.dumps(record), day(0)) for record in envelopes],
            ["line", "execution_date"],
        ),
        lake.raw,
    )
    sources = {"earlier_write": from_earlier_writes(lake.raw)}
    repair_stats(spark, lake.raw, sources)
    records = [
        json.loads(line)
        for (line,) in collect_sorted_rows(
            raw_lines_table(spark, lake.raw).read(), "line"
        )
    ]
    repaired = {
        **envelopes[1],
        "stats": stats,
        "run_id": 2**62 + 1,
        "ingestion_timestamp": None,
    }
    assert [record for record in records if record not in envelopes] == [repaired]
    assert collect_sorted_rows(
        read_latest_envelopes(spark, lake.raw), "stats.play_count", "stats.visitors"
    ) == [(3, None)]

    mtimes_before = get_file_mtimes(lake.raw)
    assert (
        repair_stats(spark, lake.raw, sources).isEmpty()
        and get_file_mtimes(lake.raw) == mtimes_before
    )


def test_repair_does_not_supersede_concurrent_ingest(spark, lake):
    def fetch_with_concurrent_ingest(missing_df):
        land(spark, lake, envelope(2, 0, 1, 99, "02:00:01"))
        return missing_df.selectExpr("*", """'{"play_count": 5}' AS stats""")

    land(spark, lake, envelope(1, 0, 1, None), envelope(1, 0, 2, None))
    repair_stats(spark, lake.raw, {"slow": fetch_with_concurrent_ingest})
    assert collect_sorted_rows(
        read_latest_envelopes(spark, lake.raw), "media_id", "stats.play_count"
    ) == [(1, 99), (2, 5)]


def test_cli_repairs_one_date_and_incremental_curate_patches_warehouse(
    spark, lake, tmp_path
):
    land(
        spark,
        lake,
        *(
            envelope(n, date, 1, plays)
            for date in (0, 1)
            for n, plays in ((1, 8), (2, None))
        ),
    )
    curate_args = ["curate", "--lake", lake.root, "--new-files"]
    repair_args = ["repair", "--lake", lake.root, "--date", day(1)]
    assert (
        main(
            [
                *repair_args,
                "--host",
                "https://host.invalid",
                "--token-file",
                str(tmp_path / "absent"),
            ]
        )
        == 1
    )
    assert [main(curate_args), main(repair_args), main(curate_args)] == [0, 0, 0]
    assert collect_sorted_rows(
        read_table(spark, lake.root, FACT_TABLE), "execution_date", "plays"
    ) == [(day(0), None), (day(1), 8)]


def test_throttled_period_ends_at_minute_with_low_throttle_rate(spark):
    statuses_by_minute = {
        0: [429] * 3 + [200] * 6,
        1: [429, None, *[404] * 12],
        2: [429, *[200] * 20],
        3: [429],
    }
    responses = [
        {
            "run_id": 1,
            "media_ref": str(n),
            "fetched_at": NOON + timedelta(minutes=minute),
            "http_status": status,
        }
        for minute, statuses in statuses_by_minute.items()
        for n, status in enumerate(statuses)
    ]
    assert collect_sorted_rows(
        find_throttled_periods(create_df(spark, "stats_replies", responses * 2))
    ) == [
        ("2025-10-01T12:00:00.000000", 2, 23, 4, 14 / 60, 9 / 60),
        ("2025-10-01T12:03:00.000000", 1, 1, 1, 1 / 60, 0.0),
    ]
