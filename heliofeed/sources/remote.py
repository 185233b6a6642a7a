"""Fetch the remote feed over HTTP from the executors.

A run's window is requested one day at a time, which keeps responses small and lets many runs be
fetched in parallel. All responses, including failures, are kept with their status code; validation
is left to the load job.
"""

import http.client
import re
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import NamedTuple
from urllib.parse import urlencode, urljoin, urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from heliofeed.operators.batching import resolve_run_dates, explode_window_days
from heliofeed.operators.numbering import with_sequential_ids
from heliofeed.schemas import RESPONSES_SCHEMA, to_ddl, drop_fields
from heliofeed.settings import WEEKLY_SELECTION, Selection

# HTTP status codes for transient failures that are worth retrying.
RETRY_STATUSES = (429, 500, 502, 503, 504)

_PAGE_SCHEMA = pa.schema(
    [
        ("run_id", pa.int64()),
        ("fetched_at", pa.timestamp("us")),
        ("status_code", pa.int32()),
        ("body", pa.string()),
    ]
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FeedResponse(NamedTuple):
    """The status code and body (both None if no response was received) and the next page's URL."""

    status_code: int | None
    body: str | None
    next_url: str | None = None


def http_get(url: str, timeout_seconds: float) -> FeedResponse:
    """Send one GET request. The next page's URL comes from a ``Link`` header with ``rel="next"``."""
    try:
        try:
            response = urllib.request.urlopen(url, timeout=timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            body = response.read().decode("utf-8", errors="replace")
            next_link = re.search(
                r'<([^>]*)>[^,]*\brel="?next\b', response.headers.get("Link", "")
            )
            return FeedResponse(
                response.status, body, urljoin(url, next_link[1]) if next_link else None
            )
    except (OSError, http.client.HTTPException):
        return FeedResponse(None, None)


@dataclass(frozen=True)
class Feed:
    """HTTP feed client with timeouts and retries. ``connections`` limits concurrent requests."""

    url: str
    api_key: str | None = field(default=None, repr=False)
    connections: int = 8
    timeout_seconds: float = 60
    attempts: int = 3
    first_pause_seconds: float = 1
    transport: Callable[[str, float], FeedResponse] = http_get

    def pages(self, params: dict[str, str]) -> Iterator[FeedResponse]:
        """Yield the paginated responses to one request, stopping after the last page or a failure."""
        auth_params = {"api_key": self.api_key} if self.api_key else {}
        url = f"{self.url}?{urlencode({**params, **auth_params})}"
        visited_urls = set()
        while url:
            # Treat a pagination cycle or a cross-origin link as a page with no response.
            is_safe_url = (
                url not in visited_urls and urlsplit(url)[:2] == urlsplit(self.url)[:2]
            )
            visited_urls.add(url)
            response = self._ask(url) if is_safe_url else FeedResponse(None, None)
            yield response
            url = response.next_url if response.status_code == 200 else None

    def _ask(self, url: str) -> FeedResponse:
        for attempt in range(self.attempts - 1):
            response = self.transport(url, self.timeout_seconds)
            if response.status_code not in (None, *RETRY_STATUSES):
                return response
            time.sleep(self.first_pause_seconds * 2**attempt)
        return self.transport(url, self.timeout_seconds)


def fetch(
    requests: DataFrame, client: Feed, selection: Selection = WEEKLY_SELECTION
) -> DataFrame:
    """Fetch the feed responses for each run's window, skipping runs with malformed dates.

    The result is checkpointed, so rereading it does not repeat any request. Response IDs count up
    from the current time in microseconds to avoid collisions with earlier fetches.
    """
    # Selection criteria in the feed's query parameter names and formats.
    filters = {
        "mostAccurateOnly": str(selection.most_accurate_only).lower(),
        "speed": f"{selection.min_speed:g}",
        "halfAngle": f"{selection.min_half_angle:g}",
        "catalog": selection.catalog,
    }

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run_id, day in zip(*batch.to_pydict().values()):
                for response in client.pages(
                    {"startDate": day, "endDate": day, **filters}
                ):
                    fetched_at = datetime.now(timezone.utc).replace(tzinfo=None)
                    columns = [
                        [run_id],
                        [fetched_at],
                        [response.status_code],
                        [response.body],
                    ]
                    yield pa.record_batch(columns, schema=_PAGE_SCHEMA)

    pages_df = (
        explode_window_days(resolve_run_dates(requests), selection.lookback_days)
        .selectExpr("run_id", "string(window_day) AS day")
        .repartition(client.connections, "run_id", "day")
        .mapInArrow(
            fetch_partition, to_ddl(drop_fields(RESPONSES_SCHEMA, "response_id"))
        )
    )
    return with_sequential_ids(
        pages_df, "response_id", after=time.time_ns() // 1000
    ).select(*RESPONSES_SCHEMA)
