"""HTTP client for calling the video host API from Spark tasks."""

import re
import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC
from email.utils import parsedate_to_datetime
from http.client import HTTPException
from itertools import count
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from pyspark import cloudpickle

# Serialize this module with the task closure so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# API endpoints, relative to the base URL.
LIST_PATH = "medias.json?page={page}&per_page={page_size}"
STATS_PATH = "stats/medias/{media_id}.json"

TOO_MANY_REQUESTS, _UNAVAILABLE = 429, 503
_NON_EMPTY_ARRAY = re.compile(r"\s*\[\s*[^\s\]]")
# Backoff bounds in seconds, for when the host does not send Retry-After.
_SHORTEST_PAUSE, _LONGEST_PAUSE = 0.01, 60.0
# Shrinks the request interval after each unthrottled request, so the client ramps back up to the rate limit.
_THROTTLE_RECOVERY_FACTOR = 0.98


class ApiResponse(NamedTuple):
    """An HTTP status, body and ``Retry-After`` header. ``status`` is None if no response was received."""

    status: int | None = None
    body: str | None = None
    retry_after: str | None = None


# Takes a URL, headers and a timeout; returns an ``ApiResponse`` or a tuple of its leading fields.
Transport = Callable[[str, Mapping[str, str], float], tuple]


def http_get(
    url: str, headers: Mapping[str, str], timeout_seconds: float
) -> ApiResponse:
    """Send a GET request. Headers are not forwarded on redirects, to avoid leaking the token."""
    request = Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with urlopen(request, timeout=timeout_seconds) as response:
            return ApiResponse(
                response.status, response.read().decode("utf-8", "replace")
            )
    except HTTPError as error:
        return ApiResponse(error.code, retry_after=error.headers.get("Retry-After"))
    except (OSError, HTTPException):
        return ApiResponse()


def parse_retry_after(retry_after: str | None, now: float) -> float | None:
    """Parse a ``Retry-After`` header (seconds or HTTP date) into a delay in seconds, or None if missing or invalid."""
    if re.fullmatch(r"\s*\d+(?:\.\d+)?\s*", str(retry_after)):
        return float(retry_after)
    try:
        retry_at = parsedate_to_datetime(retry_after)
    except ValueError:
        return None
    return max(retry_at.replace(tzinfo=retry_at.tzinfo or UTC).timestamp() - now, 0.0)


@dataclass(frozen=True)
class HostApi:
    """Connection, rate limit and retry settings for the host API.

    ``requests_per_second`` is the total across all tasks. ``attempts`` applies to network and server errors;
    throttled responses do not count towards it. ``patience_seconds`` is the longest a client waits under continuous
    throttling. A single request is abandoned after a third of that time, or after ``refusals`` throttled responses.
    """

    base_url: str
    token: str = field(default="", repr=False)
    transport: Transport = http_get
    timeout_seconds: float = 30.0
    concurrency: int = 8
    page_size: int = 100
    pages_per_task: int = 1_000
    lookups_per_task: int = 50_000
    attempts: int = 3
    backoff_seconds: float = 1.0
    requests_per_second: float = float("inf")
    refusals: int = 50
    patience_seconds: float = 900.0
    clock: Callable[[], float] = time.time
    sleep: Callable[[float], None] = time.sleep


class RateLimitedClient:
    """A per-task client that sends requests sequentially within its share of the rate limit.

    When throttled, it respects ``Retry-After`` or falls back to exponential backoff, then resumes
    at half its request rate. If waiting would exceed ``patience_seconds``, requests fail fast as
    throttled without being sent, until the retry time is reached.
    """

    def __init__(self, api: HostApi):
        self.api = api
        self._gap = self._least_gap = api.concurrency / api.requests_per_second
        self._next_at, self._pause = 0.0, 0.0
        self._throttled_since: float | None = None

    def _take_turn(self) -> bool:
        """Block until the next request is allowed. Return False if waiting would exceed ``patience_seconds``."""
        if (wait_seconds := self._next_at - self.api.clock()) > 0:
            if (
                self._throttled_since is not None
                and self._next_at - self._throttled_since > self.api.patience_seconds
            ):
                return False
            self.api.sleep(wait_seconds)
        self._next_at = self.api.clock() + self._gap
        return True

    def _slow_down(
        self, retry_after_seconds: float | None, throttle_count: int
    ) -> None:
        delay = (
            min(self.api.backoff_seconds * 2 ** (throttle_count - 1), _LONGEST_PAUSE)
            if retry_after_seconds is None
            else retry_after_seconds
        )
        if self._throttled_since is None:
            self._throttled_since = self.api.clock()
            self._gap = max(min(2 * self._gap, delay), _SHORTEST_PAUSE, self._least_gap)
        self._next_at = self.api.clock() + max(self._gap, delay)

    def get(self, path: str) -> tuple[int | None, str | None]:
        """GET ``path`` and return the status and body, retrying on network errors, throttling and server errors."""
        api, attempts, throttle_times = self.api, 0, []
        url = f"{api.base_url.rstrip('/')}/{path}"
        headers = {"Authorization": f"Bearer {api.token}"}
        while self._take_turn():
            status, body, retry_after = ApiResponse(
                *api.transport(url, headers, api.timeout_seconds)
            )
            retry_after_seconds = parse_retry_after(retry_after, api.clock())
            if status == TOO_MANY_REQUESTS or (
                status == _UNAVAILABLE and retry_after_seconds is not None
            ):
                throttle_times.append(api.clock())
                self._slow_down(retry_after_seconds, len(throttle_times))
                if (
                    len(throttle_times) >= api.refusals
                    or throttle_times[-1] - throttle_times[0] > api.patience_seconds / 3
                ):
                    return status, body
                continue
            self._throttled_since, self._gap = None, max(
                self._gap * _THROTTLE_RECOVERY_FACTOR, self._least_gap
            )
            attempts += 1
            if (status is not None and status < 500) or attempts >= api.attempts:
                return status, body
            self._next_at = max(
                self._next_at, api.clock() + api.backoff_seconds * 2 ** (attempts - 1)
            )
        return TOO_MANY_REQUESTS, None

    def stats(self, media_id: int) -> tuple[int | None, str | None]:
        """Fetch the cumulative stats for one media item."""
        return self.get(STATS_PATH.format(media_id=media_id))

    def pages(self, first: int) -> Iterator[tuple[int, int | None, str | None, bool]]:
        """Yield ``(page, status, body, is_last)`` for every ``concurrency``-th listing page, starting at ``first``.

        Iteration stops after a page that is empty, failed or identical to the previous one.
        The duplicate check guards against a host that ignores pagination.
        """
        previous_body = None
        for page in count(first, self.api.concurrency):
            status, body = self.get(
                LIST_PATH.format(page=page, page_size=self.api.page_size)
            )
            is_last = (
                status != 200
                or not _NON_EMPTY_ARRAY.match(body or "")
                or body == previous_body
            )
            yield page, status, body, is_last
            if is_last:
                return
            previous_body = body
