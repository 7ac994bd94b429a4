"""HTTP client for the shop platform's paginated paid orders. This is the only Python that runs on executors."""

import json
import os
import random
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from http import HTTPStatus
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa

PAGE_SIZE = 5_000
TIMEOUT_SECONDS = 120
REFUSED = (HTTPStatus.UNAUTHORIZED, HTTPStatus.FORBIDDEN)


class PageRequest(NamedTuple):
    page_id: int
    fetch_id: int
    batch_start: date
    batch_end: date
    page: int


@dataclass(frozen=True)
class HttpFeed:
    """Client for a store's orders endpoint. Calling it with a request returns the response body."""

    url: str
    token: str = field(repr=False)
    secret_key: str = field(repr=False)

    @classmethod
    def from_environment(
        cls, url: str, environment: Mapping[str, str] = os.environ
    ) -> "HttpFeed":
        return cls(
            url,
            environment["KITLEDGER_FEED_TOKEN"],
            environment["KITLEDGER_FEED_SECRET_KEY"],
        )

    def http_request(self, request: PageRequest) -> Request:
        # The platform's query parameters and authentication headers.
        query = {
            "status_id[]": "paid",
            "limit": PAGE_SIZE,
            "date": f"created_at:{request.batch_start}|{request.batch_end}",
            "page": request.page,
        }
        prepared = Request(
            f"{self.url}?{urlencode(query)}",
            headers={"Content-Type": "application/json"},
        )
        prepared.add_unredirected_header("User-Token", self.token)
        prepared.add_unredirected_header("User-Secret-Key", self.secret_key)
        return prepared

    def __call__(self, request: PageRequest) -> str:
        with urlopen(self.http_request(request), timeout=TIMEOUT_SECONDS) as response:
            return response.read().decode(errors="replace")


@dataclass(frozen=True)
class PageFetcher:
    """Fetches pages from `feed`, retrying with exponential backoff and jitter after an error or an invalid body.

    Once retries are exhausted, the last body (or None) is returned so that the page still lands and its fetch is
    reported as incomplete. Authentication errors fail the job, since every other page would fail too.
    """

    feed: Callable[[PageRequest], str | None]
    attempts: int = 5
    first_pause_seconds: float = 2.0

    def fetch(self, request: PageRequest) -> str | None:
        body, backoff_seconds = None, 0.0
        for attempt in range(self.attempts):
            time.sleep(backoff_seconds)
            backoff_seconds = (
                self.first_pause_seconds * 2**attempt * random.uniform(0.5, 1.0)
            )
            try:
                body = self.feed(request)
            except HTTPError as error:
                if error.code in REFUSED:
                    raise PermissionError(
                        f"The feed refused the credentials ({error.code})."
                    ) from error
                retry_after = error.headers.get("Retry-After", "")
                backoff_seconds = (
                    max(backoff_seconds, int(retry_after))
                    if retry_after.isdecimal()
                    else backoff_seconds
                )
            except (OSError, HTTPException):
                continue
            if _is_valid_page(body):
                break
        return body

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add `landed_at` and `body` to each request row, yielding one page at a time to limit task memory."""
        for batch in batches:
            for index, row in enumerate(batch.to_pylist()):
                body = pa.array([self.fetch(PageRequest(**row))], pa.string())
                landed_at = pa.array([datetime.now(UTC)], pa.timestamp("us", "UTC"))
                yield batch.take([index]).append_column(
                    "landed_at", landed_at
                ).append_column("body", body)


def _is_valid_page(body: str | None) -> bool:
    try:
        page = json.loads(body or "")
    except ValueError:
        return False
    return isinstance(page, dict) and isinstance(page.get("data"), list)
