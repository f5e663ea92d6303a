"""Test host API rate limiting with a fake clock that advances only on sleep."""

import math
from email.utils import formatdate
from itertools import chain, pairwise, repeat

import pytest

from viewmill.sources.host import fetch_stats
from viewmill.sources.host_api import HostApi, RateLimitedClient, parse_retry_after

START_TIMESTAMP = 1_762_000_000.0


def host(respond, **settings) -> tuple[HostApi, list[float]]:
    """Return a fake host API that replies with `respond(elapsed_seconds)`, and a list recording its request times."""
    now, request_times = [START_TIMESTAMP], []

    def transport(*_):
        request_times.append(now[0] - START_TIMESTAMP)
        return respond(request_times[-1])

    def sleep(seconds):
        now[0] += seconds

    return (
        HostApi(
            "https://host.invalid",
            transport=transport,
            clock=lambda: now[0],
            sleep=sleep,
            **settings,
        ),
        request_times,
    )


def quota(requests_per_minute: int, tells: bool):
    """Build a responder that returns HTTP 429 once the per-minute quota is used, with Retry-After if `tells` is set."""
    served_minutes = []

    def respond(elapsed):
        if served_minutes.count(elapsed // 60) >= requests_per_minute:
            return 429, None, str(math.ceil(60 - elapsed % 60)) if tells else None
        served_minutes.append(elapsed // 60)
        return 200, "{}"

    return respond


@pytest.mark.parametrize(
    ("header", "seconds"),
    [
        (" 12", 12),
        ("0", 0),
        (formatdate(START_TIMESTAMP + 90, usegmt=True), 90),
        (formatdate(START_TIMESTAMP - 5), 0),
    ]
    + [(invalid_header, None) for invalid_header in (None, "", "soon", "-3", "nan")],
)
def test_parses_retry_after_as_seconds_or_date(header, seconds):
    assert parse_retry_after(header, START_TIMESTAMP) == seconds


def test_rate_limit_is_split_across_clients_and_includes_retries():
    api, request_times = host(
        lambda elapsed: (500, None),
        concurrency=4,
        requests_per_second=2,
        backoff_seconds=0.1,
    )
    client = RateLimitedClient(api)
    assert [client.stats(n) for n in range(2)] == [
        (500, None)
    ] * 2 and request_times == [0, 2, 4, 6, 8, 10]


def test_throttled_requests_respect_retry_after_without_consuming_attempts():
    responses = chain(
        [(429, None, "7"), (503, None, "30"), *[(429, None)] * 3], repeat((200, "{}"))
    )
    api, request_times = host(lambda elapsed: next(responses))
    assert RateLimitedClient(api).stats(1) == (200, "{}")
    assert [later - earlier for earlier, later in pairwise(request_times)] == [
        7,
        30,
        4,
        8,
        16,
    ]


@pytest.mark.parametrize("tells", [True, False])
def test_client_completes_all_requests_and_uses_most_of_quota(tells):
    api, request_times = host(quota(100, tells))
    client = RateLimitedClient(api)
    assert all(client.stats(n) == (200, "{}") for n in range(2000))
    assert request_times[-1] < 1.25 * 20 * 60 and len(request_times) < 1.1 * 2000


def test_lookups_fail_fast_when_retry_after_exceeds_max_wait():
    api, request_times = host(
        lambda elapsed: (429, None, "3600") if elapsed < 3600 else (200, "{}")
    )
    client = RateLimitedClient(api)
    assert [client.stats(n) for n in range(50)] == [
        (429, None)
    ] * 50 and request_times == [0]
    api.sleep(3600)
    assert client.stats(50) == (200, "{}")


def test_persistent_throttling_incurs_max_wait_once_per_client():
    api, request_times = host(lambda elapsed: (429, None), patience_seconds=300)
    client = RateLimitedClient(api)
    assert (
        all(client.stats(n) == (429, None) for n in range(50))
        and 240 <= request_times[-1] <= 300
    )


@pytest.mark.parametrize(("backoff_seconds", "most_seconds"), [(1, 450), (0, 1)])
def test_persistently_throttled_request_fails_without_blocking_later_requests(
    backoff_seconds, most_seconds
):
    api, request_times = host(
        lambda elapsed: (200, "{}") if statuses else (429, None),
        backoff_seconds=backoff_seconds,
    )
    client, statuses = RateLimitedClient(api), []
    for media_id in range(3):
        statuses.append(client.stats(media_id)[0])
    assert statuses == [429, 200, 200] and request_times[-1] < most_seconds


def test_fetch_stats_completes_all_lookups_when_throttled(spark):
    api, _ = host(quota(5, tells=False), concurrency=3)
    responses_df = fetch_stats(
        spark.range(90).selectExpr("1L AS run_id", "id AS media_id"), api
    )
    assert responses_df.groupBy("http_status").count().collect() == [(200, 90)]
