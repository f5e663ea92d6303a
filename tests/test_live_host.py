"""Tests for the live pull, using a fake HTTP transport. The token is a dummy value."""

import json
import re
import time
from dataclasses import replace
from pathlib import Path
from unittest.mock import MagicMock
from urllib.error import HTTPError, URLError

import pytest
from pyspark import TaskContext

from tests.tables import collect_sorted_rows
from viewmill.plans.ingest.job import ingest
from viewmill.sources import host_api, scratch
from viewmill.sources.host import run_live_pull, fetch_stats
from viewmill.sources.host_api import HostApi, RateLimitedClient, ApiResponse, http_get
from viewmill.sources.ledger import ledger_messages_table, ledger_runs_table
from viewmill.sources.progress import Progress
from viewmill.sources.raw_zone import read_latest_envelopes

TOKEN = "made-up-token"
BASE_URL = "https://host.invalid/v1"


def make_fake_host(media_count: int, request_log: Path, broken_page: int | None = None):
    """Build a fake API that lists IDs 1 to ``media_count``, returns 404 for every fifth ID's stats and logs requests."""

    def transport(url, headers, timeout_seconds):
        with open(request_log, "a") as log_file:
            log_file.write(f"{url}\n")
        if headers != {"Authorization": f"Bearer {TOKEN}"} or timeout_seconds != 30:
            return 401, None
        if page_match := re.fullmatch(
            rf"{BASE_URL}/medias\.json\?page=(\d+)&per_page=(\d+)", url
        ):
            page, page_size = map(int, page_match.groups())
            ids = range(
                (page - 1) * page_size + 1, min(page * page_size, media_count) + 1
            )
            return (
                (403, None)
                if page == broken_page
                else (200, json.dumps([{"id": n} for n in ids]))
            )
        media_id = int(re.fullmatch(rf"{BASE_URL}/stats/medias/(\d+)\.json", url)[1])
        return (
            (404, None)
            if media_id % 5 == 0
            else (200, json.dumps({"play_count": 2 * media_id}))
        )

    return HostApi(
        BASE_URL,
        transport=transport,
        concurrency=3,
        page_size=4,
        pages_per_task=2,
        lookups_per_task=4,
    )


def test_pull_paginates_without_duplicate_requests(spark, lake, tmp_path):
    request_log = tmp_path / "requests"
    pull = run_live_pull(
        spark, make_fake_host(30, request_log), lambda: f" {TOKEN}\n", "2025-11-02"
    )
    summary_df = ingest(pull, lake.raw, lake.ledger)

    assert collect_sorted_rows(
        summary_df, "execution_date", "status", "records_ingested"
    ) == [("2025-11-02", "SUCCESS", 30)]
    ingested_rows = collect_sorted_rows(
        read_latest_envelopes(spark, lake.raw), "media_id", "stats.play_count"
    )
    assert ingested_rows == [(n, None if n % 5 == 0 else 2 * n) for n in range(1, 31)]
    requests = request_log.read_text().splitlines()
    assert len(set(requests)) == len(requests)


@pytest.mark.parametrize("stop_at", ["pages-7", "replies-1"])
def test_interrupted_pull_resumes_in_new_process_without_duplicate_requests(
    spark, lake, tmp_path, monkeypatch, stop_at
):
    def interrupting_step(progress, name, writer, original_step=Progress.step):
        if name == stop_at:
            raise InterruptedError
        return original_step(progress, name, writer)

    def run_pull(secret=lambda: TOKEN, **overrides):
        return run_live_pull(
            spark,
            replace(make_fake_host(30, request_log), **overrides),
            secret,
            "2025-11-02",
            lake.pulls,
        )

    request_log = tmp_path / "requests"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(scratch, "_OWN_NAME", "viewmill-of-another-process")
        patch.setattr(Progress, "step", interrupting_step)
        run_pull()
    checkpoint_files = set(Path(lake.pulls).rglob("part-*"))
    ingest(run_pull(secret=str), lake.raw)

    assert collect_sorted_rows(
        ingest(run_pull(concurrency=2), lake.raw), "status", "records_ingested"
    ) == [("SUCCESS", 30)]
    ingested_rows = collect_sorted_rows(
        read_latest_envelopes(spark, lake.raw), "media_id", "stats.play_count"
    )
    assert ingested_rows == [(n, None if n % 5 == 0 else 2 * n) for n in range(1, 31)]
    requests = request_log.read_text().splitlines()
    assert (
        len(set(requests)) == len(requests)
        and checkpoint_files == set(Path(lake.pulls).rglob("part-*")) != set()
    )


def test_pull_is_reused_after_write_failure_and_refetched_after_success(
    spark, lake, tmp_path
):
    def run_ingest(raw_root: str) -> None:
        try:
            ingest(
                run_live_pull(
                    spark,
                    make_fake_host(3, request_log),
                    lambda: TOKEN,
                    "2025-11-02",
                    lake.pulls,
                ),
                raw_root,
                lake.ledger,
            )
        finally:
            request_counts.append(len(request_log.read_text().splitlines()))

    request_log = tmp_path / "requests"
    request_counts = []
    with pytest.raises(Exception, match="requests"):
        run_ingest(str(request_log))
    run_ingest(lake.raw)
    run_ingest(lake.raw)
    assert request_counts == [7, 7, 14]
    statuses = collect_sorted_rows(
        ledger_runs_table(spark, lake.ledger).read(), "run_id", "status"
    )
    assert [status for _, status in statuses] == ["FAILED", "SUCCESS", "SUCCESS"]


def test_progress_is_keyed_by_date_host_and_page_size_and_reruns_incomplete_steps(
    spark, tmp_path
):
    def checkpoint_step(date="2025-11-02", expression="id", **overrides):
        progress = Progress.resume(
            spark, str(tmp_path), date, replace(HostApi(BASE_URL), **overrides)
        )
        return progress.step(
            "pages-1", lambda: spark.range(1).selectExpr(expression).write
        )

    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        checkpoint_step(expression="1 / id AS id")
    assert spark.read.parquet(
        checkpoint_step()
    ).count() == 1 and checkpoint_step() == checkpoint_step(concurrency=2)
    assert (
        len(
            {
                checkpoint_step(),
                checkpoint_step("2025-11-03"),
                checkpoint_step(page_size=5),
                checkpoint_step(base_url="https://other.invalid"),
            }
        )
        == 4
    )


def test_fetch_stats_respects_concurrency_limit(spark):
    def slow_transport(url, headers, timeout_seconds):
        started_at = time.time()
        time.sleep(0.05)
        return 200, f"{started_at} {time.time()} {TaskContext.get().partitionId()}"

    media_df = spark.range(0, 40, numPartitions=8).selectExpr(
        "1L AS run_id", "id AS media_id"
    )
    responses_df = fetch_stats(
        media_df,
        HostApi(BASE_URL, transport=slow_transport, concurrency=3, lookups_per_task=10),
    )
    spans = [
        tuple(map(float, body.split()))
        for (body,) in collect_sorted_rows(responses_df, "body")
    ]
    assert len(spans) == 40 and {partition_id for *_, partition_id in spans} == {
        0,
        1,
        2,
    }
    assert (
        max(
            sum(start <= timestamp < end for start, end, _ in spans)
            for timestamp, *_ in spans
        )
        <= 3
    )


def test_live_run_is_recorded_as_failed_when_raw_write_fails(spark, lake, tmp_path):
    (tmp_path / "in-the-way").write_text("")
    pull = run_live_pull(spark, make_fake_host(3, tmp_path / "requests"), lambda: TOKEN)
    with pytest.raises(Exception, match="in-the-way"):
        ingest(pull, str(tmp_path / "in-the-way"), lake.ledger)
    [record] = ledger_runs_table(spark, lake.ledger).read().collect()
    assert (record.status, record.failure, record.records_ingested) == (
        "FAILED",
        "Unexpected error",
        0,
    )
    assert (
        ledger_messages_table(spark, lake.ledger).read().first().message.count(": ")
        >= 2
    )


def test_token_is_not_leaked_in_files_or_repr(spark, lake, tmp_path):
    pull = run_live_pull(spark, make_fake_host(3, tmp_path / "requests"), lambda: TOKEN)
    [record] = ingest(pull, lake.raw, lake.ledger).collect()
    assert record.execution_date == record.start_time[:10]
    assert not any(
        TOKEN.encode() in path.read_bytes() for path in Path(lake.root).rglob("part-*")
    )
    assert TOKEN not in repr(HostApi(BASE_URL, TOKEN))


@pytest.mark.parametrize(
    "secret",
    [lambda: "  ", lambda: f"{TOKEN}\nmore", lambda: Path("no-such-file").read_text()],
)
def test_missing_or_malformed_token_fails_run_before_any_request(
    spark, lake, tmp_path, secret
):
    summary_df = ingest(
        run_live_pull(spark, make_fake_host(3, tmp_path / "requests"), secret), lake.raw
    )
    assert collect_sorted_rows(summary_df, "status", "failure") == [
        ("FAILED", "Token retrieval failed")
    ]
    assert (
        not (tmp_path / "requests").exists() and TOKEN not in summary_df.first().message
    )


def test_failed_page_fails_run_and_skips_stats_lookups(spark, lake, tmp_path):
    request_log = tmp_path / "requests"
    summary_df = ingest(
        run_live_pull(
            spark, make_fake_host(30, request_log, broken_page=5), lambda: TOKEN
        ),
        lake.raw,
    )
    assert collect_sorted_rows(summary_df, "failure", "cause", "page_no") == [
        ("Media fetch failed", "forbidden", 5)
    ]
    assert collect_sorted_rows(summary_df, "message") == [
        ("Media fetch failed: forbidden on page 5 (HTTP status 403)",)
    ]
    assert "/stats/" not in request_log.read_text()


@pytest.mark.parametrize(
    ("statuses", "asked"),
    [
        ([None, 429, 200], 3),
        ([503, 503, 503, 200], 3),
        ([404, 200], 1),
        ([200, 200], 1),
    ],
)
def test_retries_only_transient_failures(statuses, asked):
    transport = MagicMock(side_effect=[(status, None) for status in statuses])
    assert RateLimitedClient(
        HostApi(BASE_URL, transport=transport, backoff_seconds=0)
    ).stats(1) == (statuses[asked - 1], None)
    assert transport.call_count == asked


def test_run_fails_when_host_ignores_pagination(spark, lake):
    api = HostApi(BASE_URL, transport=lambda *_: (200, '[{"id": 1}]'), concurrency=8)
    [record] = ingest(run_live_pull(spark, api, lambda: TOKEN), lake.raw).collect()
    assert (record.status, record.cause) == ("FAILED", "no_paging")
    assert (
        record.message
        == "Media fetch failed: paging had no effect, as page 16 repeats page 1"
    )
    assert read_latest_envelopes(spark, lake.raw).isEmpty()


def test_http_get_returns_errors_as_responses_and_omits_token_on_redirect(monkeypatch):
    response = MagicMock(status=200)
    response.read.return_value = "[é]".encode()
    response.__enter__.return_value = response
    http_errors = [
        HTTPError(BASE_URL, 403, "", {}, None),
        HTTPError(BASE_URL, 429, "", {"Retry-After": "7"}, None),
    ]
    mock_urlopen = MagicMock(
        side_effect=[response, *http_errors, URLError(""), TimeoutError()]
    )
    monkeypatch.setattr(host_api, "urlopen", mock_urlopen)

    responses = [http_get(BASE_URL, {"Authorization": TOKEN}, 30) for _ in range(5)]
    assert responses == [
        ApiResponse(200, "[é]"),
        ApiResponse(403),
        ApiResponse(429, retry_after="7"),
        ApiResponse(),
        ApiResponse(),
    ]
    [request], kwargs = mock_urlopen.call_args
    assert (request.headers, request.unredirected_hdrs, kwargs) == (
        {},
        {"Authorization": TOKEN},
        {"timeout": 30},
    )
