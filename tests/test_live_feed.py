"""Tests for the feed client using stubbed responses. The URL and credentials are fake."""

import json
from datetime import date
from email.message import Message
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlparse

import pytest

from kitledger.operators.pages import paid_lines
from kitledger.operators.windows import build_weekly_windows
from kitledger.sources import feed_client
from kitledger.sources.datasets import landing_table, read_pages
from kitledger.sources.feed_client import HttpFeed, PageFetcher, PageRequest
from kitledger.sources.live_feed import build_fetches, land_pages
from tests.builders import WEEK_1, WEEK_2, order, make_page_body, collect_sorted

REQUEST = PageRequest(1, 1, WEEK_1, date(2021, 2, 7), 3)
URL = "https://shop.example/orders"


def make_http_error(code: int, retry_after: str = "") -> HTTPError:
    headers = Message()
    headers["Retry-After"] = retry_after
    return HTTPError(URL, code, "error", headers, None)


def make_stub_feed(*responses):
    remaining = iter(responses)

    def feed(_: PageRequest) -> str:
        response = next(remaining)
        if isinstance(response, Exception):
            raise response
        return response

    return feed


@pytest.fixture
def pauses(monkeypatch) -> list[float]:
    sleep_durations = []
    monkeypatch.setattr(feed_client.time, "sleep", sleep_durations.append)
    return sleep_durations


def test_request_includes_window_and_page_without_leaking_credentials():
    environment = {
        "KITLEDGER_FEED_TOKEN": "made-up-1",
        "KITLEDGER_FEED_SECRET_KEY": "made-up-2",
    }
    feed = HttpFeed.from_environment(URL, environment)
    request = feed.http_request(REQUEST)
    assert parse_qs(urlparse(request.full_url).query) == {
        "status_id[]": ["paid"],
        "limit": ["5000"],
        "date": ["created_at:2021-02-01|2021-02-07"],
        "page": ["3"],
    }
    assert sorted(request.unredirected_hdrs.values()) == ["made-up-1", "made-up-2"]
    assert "made-up" not in repr(feed) + request.full_url


def test_retries_errors_and_malformed_bodies_with_backoff(pauses):
    feed = make_stub_feed(
        TimeoutError(),
        "<html>",
        make_http_error(429, retry_after="60"),
        make_page_body(),
    )
    assert PageFetcher(feed).fetch(REQUEST) == make_page_body()
    assert 0 == pauses[0] < pauses[1] <= pauses[2] < pauses[3] == 60


def test_returns_last_received_body_when_retries_are_exhausted(pauses):
    assert (
        PageFetcher(make_stub_feed("<html>", make_http_error(502)), attempts=2).fetch(
            REQUEST
        )
        == "<html>"
    )


def test_authentication_error_is_not_retried(pauses):
    with pytest.raises(PermissionError, match="401"):
        PageFetcher(make_stub_feed(make_http_error(401))).fetch(REQUEST)


def test_rerun_requests_only_failed_pages(spark, tmp_path):
    orders = {week: order(0, week) for week in (WEEK_1, WEEK_2)}

    def make_fetcher(failing_page: tuple | None):
        def feed(request) -> str:
            if (request.batch_start, request.page) == failing_page:
                raise ConnectionError
            page_order = {
                **orders[request.batch_start],
                "number": request.batch_start.day * 10 + request.page,
            }
            return json.dumps(
                {"meta": {"pagination": {"total_pages": 3}}, "data": [page_order]}
            )

        return PageFetcher(feed, first_pause_seconds=0)

    fetches = build_fetches(
        build_weekly_windows(spark, WEEK_1, date(2021, 2, 9)),
        run_date=date(2021, 2, 10),
    )
    landing = landing_table(spark, str(tmp_path))
    first_run = land_pages(fetches, make_fetcher((WEEK_2, 2)), landing, connections=2)
    assert collect_sorted(first_run, "landings", "missing_pages") == [(3, 0), (3, 1)]
    second_run = land_pages(fetches, make_fetcher(None), landing, connections=2)
    assert collect_sorted(second_run, "landings", "missing_pages") == [(3, 0), (4, 0)]

    pages = read_pages(spark, str(tmp_path))
    assert collect_sorted(pages, "page_id") == [(page_id,) for page_id in range(1, 8)]
    assert [
        int(number) for (number,) in collect_sorted(paid_lines(pages), "order_id")
    ] == [11, 12, 13, 81, 82, 83]


def test_fetch_ids_are_unique_across_window_lengths(spark):
    windows = spark.range(400).selectExpr(
        "DATE '2021-02-01' AS batch_start", "batch_start + int(id) AS batch_end"
    )
    assert (
        build_fetches(windows, date(2024, 1, 1)).select("fetch_id").distinct().count()
        == 400
    )
