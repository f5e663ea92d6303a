"""Tests for the ingest job on recorded API responses. The truncated bodies are synthetic test data."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from tests.tables import NOON, create_df, collect_sorted_rows, write_tables
from viewmill.plans.daily import run_daily
from viewmill.plans.ingest import job
from viewmill.plans.ingest.job import ingest
from viewmill.plans.ingest.queries import ingest_failure_causes
from viewmill.plans.ingest.steps import run_summary
from viewmill.plans.quality.queries import run_ledger_errors, run_ledger_health
from viewmill.sources.catalog import Catalog, new_scratch_database_name
from viewmill.sources.host import Pull, read_recorded_pull
from viewmill.sources.ledger import ledger_messages_table, ledger_runs_table
from viewmill.sources.raw_zone import raw_lines_table, read_latest_envelopes


def run(run_id, minutes=0, **columns):
    started_at = NOON + timedelta(minutes=minutes)
    return {
        "run_id": run_id,
        "started_at": started_at,
        "ended_at": started_at + timedelta(seconds=2),
        **columns,
    }


def make_page_response(run_id, payload, page_no=1, status=200):
    body = payload if isinstance(payload, str) else json.dumps(payload, indent=1)
    return {"run_id": run_id, "page_no": page_no, "http_status": status, "body": body}


def make_stats_response(run_id, media_id, stats, status=200, seconds=0):
    fetched_at = NOON + timedelta(seconds=seconds)
    body = json.dumps(stats, indent=1)
    return {
        "run_id": run_id,
        "media_ref": str(media_id),
        "fetched_at": fetched_at,
        "http_status": status,
        "body": body,
    }


@pytest.fixture
def pull(spark):
    def make_pull(runs, pages, responses=()):
        tables = {
            "ingest_runs": runs,
            "media_pages": pages,
            "stats_replies": list(responses),
        }
        return Pull(*(create_df(spark, name, rows) for name, rows in tables.items()))

    return make_pull


def test_envelope_preserves_full_api_payloads(spark, pull, lake):
    media = {
        "id": 1,
        "name": "Démo\n🎬",
        "progress": 1.0,
        "tags": ["a", None],
        "project": None,
    }
    stats = {"play_count": 5.0, "actions": [{"count": 2}], "visitors": None}
    ingest(
        pull(
            [run(1)],
            [make_page_response(1, [media, {"type": "Audio"}])],
            [make_stats_response(1, 1, stats)],
        ),
        lake.raw,
    )

    envelopes = [
        json.loads(line)
        for (line,) in collect_sorted_rows(
            raw_lines_table(spark, lake.raw).read(), "line"
        )
    ]
    run_metadata = {"ingestion_timestamp": "2025-10-01T12:00:00.000000", "run_id": 1}
    assert envelopes == [
        {
            "media_id": 1,
            "name": media["name"],
            "media_info": media,
            "stats": stats,
            **run_metadata,
        },
        {
            "media_id": None,
            "name": "unknown",
            "media_info": {"type": "Audio"},
            "stats": {},
            **run_metadata,
        },
    ]
    assert isinstance(envelopes[0]["stats"]["play_count"], float)


def test_failed_stats_lookup_ingests_media_without_error(spark, pull, lake):
    responses = [
        make_stats_response(1, 1, {"play_count": 3}),
        make_stats_response(1, 1, {"play_count": 4}, status=429, seconds=1),
    ]
    summary_df = ingest(
        pull([run(1)], [make_page_response(1, [{"id": 1}])], responses), lake.raw
    )
    assert collect_sorted_rows(
        summary_df, "status", "records_ingested", "error_count"
    ) == [("SUCCESS", 1, 0)]
    assert collect_sorted_rows(
        read_latest_envelopes(spark, lake.raw), "media_id", "stats.play_count"
    ) == [(1, None)]


def test_failed_run_writes_no_raw_data_and_records_error_once(spark, pull, lake):
    runs = [run(1, token_error="refused"), run(2), run(3), run(4), run(5)]
    pages = [
        make_page_response(1, [{"id": 1}]),
        make_page_response(2, [{"id": 2}, 7]),
        make_page_response(2, '[{"id": 3', page_no=2),
    ]
    for _ in range(2):
        ingest(
            pull(
                runs,
                [
                    *pages,
                    make_page_response(3, [], status=401),
                    make_page_response(5, [], status=None),
                ],
            ),
            lake.raw,
            lake.ledger,
        )
    assert (
        collect_sorted_rows(
            ledger_runs_table(spark, lake.ledger).read(), "status", "records_ingested"
        )
        == [("FAILED", 0)] * 5
    )
    assert collect_sorted_rows(
        ledger_messages_table(spark, lake.ledger).read(), "run_id", "message"
    ) == [
        (1, "Token retrieval failed: refused"),
        (2, "Media fetch failed: not_json on page 2 (HTTP status 200)"),
        (3, "Media fetch failed: unauthorized on page 1 (HTTP status 401)"),
        (4, "Media fetch failed: no_page was received"),
        (5, "Media fetch failed: no_answer on page 1"),
    ]
    assert read_latest_envelopes(spark, lake.raw).isEmpty()


def test_records_one_message_per_skipped_element_across_restarts(spark, lake, tmp_path):
    pages = [make_page_response(1, [None] * 150 + [{"id": 1}])] * 2
    data_dir = write_tables(
        tmp_path, ingest_runs=[run(1)], media_pages=pages, stats_replies=[]
    )
    for _ in range(2):
        ingest(read_recorded_pull(spark, data_dir), lake.raw, lake.ledger)
    [record] = ledger_runs_table(spark, lake.ledger).read().collect()
    assert (record.status, record.records_ingested, record.error_count) == (
        "SUCCESS",
        1,
        150,
    )
    expected_messages = sorted(
        (f"Processing error: element {n + 1} of page 1 is no object",)
        for n in range(150)
    )
    assert (
        collect_sorted_rows(ledger_messages_table(spark, lake.ledger).read(), "message")
        == expected_messages
    )
    assert (
        collect_sorted_rows(run_summary(spark, data_dir), "message")
        == expected_messages
    )
    assert collect_sorted_rows(
        run_ledger_errors(spark, lake.root), "messages", "runs"
    ) == [(150, 1)]
    assert collect_sorted_rows(
        run_ledger_health(spark, lake.root), "runs_with_errors"
    ) == [(1,)]


def test_rerun_upserts_media_and_replaying_old_run_has_no_effect(spark, pull, lake):
    first_pull = pull(
        [run(9)],
        [
            make_page_response(
                9, [{"id": 1, "name": "old"}, {"id": 2, "name": "omitted"}]
            )
        ],
    )
    rerun_pull = pull(
        [run(3, minutes=900, execution_date="2025-10-01")],
        [make_page_response(3, [{"id": 1, "name": "new"}])],
    )
    for current_pull in (first_pull, rerun_pull, first_pull):
        ingest(current_pull, lake.raw)
    latest_rows = collect_sorted_rows(
        read_latest_envelopes(spark, lake.raw), "execution_date", "name"
    )
    assert latest_rows == [("2025-10-01", "new"), ("2025-10-01", "omitted")]


def test_ledger_write_failure_does_not_fail_ingest(spark, pull, lake, tmp_path, caplog):
    (tmp_path / "in-the-way").write_text("")
    summary_df = ingest(
        pull([run(1)], [make_page_response(1, [{"id": 1}])]),
        lake.raw,
        str(tmp_path / "in-the-way"),
    )
    assert (
        collect_sorted_rows(summary_df, "status") == [("SUCCESS",)]
        and read_latest_envelopes(spark, lake.raw).count() == 1
    )
    assert "could not be written" in caplog.text


def test_recorded_run_is_not_added_to_ledger_when_raw_write_fails(
    pull, lake, monkeypatch
):
    def failing_write(*_):
        raise InterruptedError

    monkeypatch.setattr(job, "raw_write", failing_write)
    with pytest.raises(InterruptedError):
        ingest(
            pull([run(1)], [make_page_response(1, [{"id": 1}])]), lake.raw, lake.ledger
        )
    assert not Path(lake.ledger).exists()


def test_recorded_pull_can_be_replayed_for_single_date(spark, lake, tmp_path):
    runs = [
        run(1),
        run(2, minutes=900),
        run(3, minutes=900, execution_date="2025-10-01"),
    ]
    pages = [make_page_response(n, [{"id": n}]) for n in (1, 2, 3)]
    data_dir = write_tables(
        tmp_path, ingest_runs=runs, media_pages=pages, stats_replies=[]
    )
    assert collect_sorted_rows(
        ingest(read_recorded_pull(spark, data_dir, "2025-10-01"), lake.raw), "run_id"
    ) == [(1,), (3,)]


def test_daily_pipeline_is_idempotent_after_partial_run(spark, pull, lake):
    responses = [
        make_stats_response(1, 1, {"play_count": 3, "engagement": 0.5}),
        make_stats_response(1, 2, {"play_count": 4, "visitors": 2}),
    ]
    daily_pull = pull(
        [run(1)], [make_page_response(1, [{"id": 1}, {"id": 2}])], responses
    )
    catalog = Catalog(spark, new_scratch_database_name())
    ingest(daily_pull, lake.raw)
    for _ in range(2):
        assert collect_sorted_rows(
            run_daily(daily_pull, lake, catalog).key_metrics
        ) == [("2025-10-01", 2, 7, 2, 0.5)]
    assert ledger_runs_table(spark, lake.ledger).read().count() == 1
    assert catalog.latest_date() == "2025-10-01"


def test_each_failed_run_has_one_cause_matching_ledger(spark, lake, tmp_path):
    invalid_responses = [
        (None, "[]"),
        (401, "[]"),
        (403, ""),
        (204, "[]"),
        (200, "[] []"),
        (200, "null"),
        (200, '{"a":1,"a":2}'),
    ]
    pages = [
        make_page_response(n, body, 2, status)
        for n, (status, body) in enumerate(invalid_responses, 3)
    ] * 2
    pages += [
        make_page_response(1, [], status=500),
        make_page_response(4, [7]),
        make_page_response(4, "", 3, None),
        make_page_response(10, [7, None]),
        make_page_response(99, ""),
    ]
    runs = [run(1, token_error=""), *map(run, range(2, 11))]
    data_dir = write_tables(
        tmp_path, ingest_runs=runs, media_pages=pages, stats_replies=[]
    )
    causes_df = ingest_failure_causes(spark, data_dir)
    assert collect_sorted_rows(
        causes_df, "run_id", "cause", "page_no", "http_status"
    ) == [
        (1, "no_token", None, None),
        (2, "no_page", None, None),
        (3, "no_answer", 2, None),
        (4, "unauthorized", 2, 401),
        (5, "forbidden", 2, 403),
        (6, "http_error", 2, 204),
        (7, "not_json", 2, 200),
        (8, "not_array", 2, 200),
        (9, "not_array", 2, 200),
    ]
    ingest(read_recorded_pull(spark, data_dir), lake.raw, lake.ledger)
    ledger_failures_df = (
        ledger_runs_table(spark, lake.ledger)
        .read()
        .filter("cause IS NOT NULL OR message IS NOT NULL")
    )
    assert collect_sorted_rows(
        ledger_failures_df, *causes_df.columns
    ) == collect_sorted_rows(causes_df)
