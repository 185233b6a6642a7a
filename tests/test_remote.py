"""Test the remote feed client with a stubbed network. The URLs and API key are placeholders."""

import io
import json
import urllib.error
import urllib.request
from datetime import date, datetime
from email.message import Message
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

import pytest

from heliofeed.plans.response_loads import RunFailedError, load_from_feed
from heliofeed.sources.landing import read_landing
from heliofeed.sources.remote import FeedResponse, Feed, fetch, http_get
from tests import rows

FEED_URL = "https://feed.example.org/analyses"


def make_stub_feed(*responses: FeedResponse) -> Feed:
    """Create a client whose transport returns the given responses in order."""
    remaining = list(responses)
    return Feed(
        FEED_URL, first_pause_seconds=0, transport=lambda url, timeout: remaining.pop(0)
    )


def test_fetch_requests_each_day_in_window_with_filters(spark):
    def echo_transport(url: str, timeout: float) -> FeedResponse:
        return FeedResponse(200, json.dumps(dict(parse_qsl(urlsplit(url).query))))

    requests = rows.make_requests_df(
        spark,
        rows.make_request(1, "2024-3-1"),
        rows.make_request(2, None, triggered_at=datetime(2024, 1, 14, 23, 59)),
        rows.make_request(3, "soon"),
    )
    responses = fetch(
        requests, Feed(FEED_URL, api_key="made up", transport=echo_transport)
    ).collect()
    days_by_run = {
        1: [*(f"2024-02-{d}" for d in range(23, 30)), "2024-03-01"],
        2: [f"2024-01-{d:02}" for d in range(7, 15)],
    }
    filters = {
        "mostAccurateOnly": "true",
        "speed": "500",
        "halfAngle": "30",
        "catalog": "ALL",
    }
    sorted_responses = sorted(responses, key=lambda row: row.body)
    assert [(row.run_id, json.loads(row.body)) for row in sorted_responses] == [
        (run_id, {"startDate": day, "endDate": day, **filters, "api_key": "made up"})
        for run_id in (2, 1)
        for day in days_by_run[run_id]
    ]
    assert len({row.response_id for row in responses}) == 16


def test_retries_transient_failures_and_returns_last_response():
    flaky_client = make_stub_feed(
        FeedResponse(None, None), FeedResponse(429, ""), FeedResponse(200, "[]")
    )
    assert list(flaky_client.pages({})) == [FeedResponse(200, "[]")]
    assert list(make_stub_feed(*[FeedResponse(503, "busy")] * 3).pages({})) == [
        FeedResponse(503, "busy")
    ]
    assert list(make_stub_feed(FeedResponse(403, "no")).pages({})) == [
        FeedResponse(403, "no")
    ]


@pytest.mark.parametrize(
    "link, last",
    [
        (f"{FEED_URL}?page=3", 200),
        (f"{FEED_URL}?page=2", None),
        ("file:///etc/hosts", None),
        ("https://example.com", None),
    ],
)
def test_pagination_follows_links_but_rejects_cycles_and_external_urls(link, last):
    client = make_stub_feed(
        FeedResponse(200, "[1]", f"{FEED_URL}?page=2"),
        FeedResponse(200, "[2]", link),
        FeedResponse(200, "[3]"),
    )
    assert [response.status_code for response in client.pages({})] == [200, 200, last]


def test_http_get_handles_success_http_error_and_timeout(monkeypatch):
    headers = Message()
    headers["Link"] = '<?page=1>; rel="prev", <?page=3>; rel="next"'

    def fake_urlopen(url: str, timeout: float):
        if url.endswith("refuse"):
            raise urllib.error.HTTPError(
                url, 429, "Too Many", Message(), io.BytesIO(b"slow down")
            )
        if url.endswith("silent"):
            raise TimeoutError
        return addinfourl(io.BytesIO('["é"]'.encode()), headers, url, 200)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_get(FEED_URL, 1) == FeedResponse(200, '["é"]', f"{FEED_URL}?page=3")
    assert http_get(f"{FEED_URL}?refuse", 1) == FeedResponse(429, "slow down")
    assert http_get(f"{FEED_URL}?silent", 1) == FeedResponse(None, None)


def test_weekly_load_end_to_end(spark, table, journal, tmp_path):
    body = json.dumps([rows.DEFAULT_RECORD])

    def healthy_transport(url: str, timeout: float) -> FeedResponse:
        return FeedResponse(200, body if "startDate=2024-01-10" in url else "[]")

    def flaky_transport(url: str, timeout: float) -> FeedResponse:
        return FeedResponse(500 if "startDate=2024-01-12" in url else 200, "[]")

    load_args = str(tmp_path / "landing"), table, journal, date(2024, 1, 14)
    assert load_from_feed(Feed(FEED_URL, transport=healthy_transport), *load_args) == 1
    with pytest.raises(RunFailedError, match="bad_status"):
        load_from_feed(
            Feed(FEED_URL, attempts=1, transport=flaky_transport), *load_args
        )
    assert rows.values(table.read(), "datetime_event") == [
        rows.DEFAULT_RECORD["time21_5"]
    ]
    assert rows.values(read_landing(spark, load_args[0]), "status_code") == [
        200
    ] * 15 + [500]
    assert rows.values(journal.statuses.read(), "status") == ["ERROR", "OK"]


def test_fetch_exception_is_recorded_in_journal_and_outbox(table, journal, tmp_path):
    def failing_transport(url: str, timeout: float) -> FeedResponse:
        raise ValueError("no route")

    with pytest.raises(Exception, match="no route"):
        load_from_feed(
            Feed(FEED_URL, transport=failing_transport),
            str(tmp_path),
            table,
            journal,
            date(2024, 1, 7),
        )
    statuses = rows.values(journal.statuses.read(), "process_date", "cause")
    assert statuses == [("2024-01-07", "extract_failed")]
    assert rows.values(journal.outbox.read(), "subject") == ["[ERROR] ETL"]
