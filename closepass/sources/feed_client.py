"""HTTP client that runs on the executors to fetch date windows from the remote feed."""

import os
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote_plus, urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame

from closepass.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

API_KEY_ENV_VAR = "CLOSEPASS_API_KEY"
MISSING_API_KEY_ERROR = f"{API_KEY_ENV_VAR} is not set"

_WINDOWS_PER_BATCH = 32

_WINDOW_COLUMNS = ("run_id", "feed_id", "start_date", "end_date")
_RESPONSE_DDL = (
    "fetched_at timestamp_ntz, http_status int, error_text string, body string"
)
_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "error_text": pa.string(),
        "body": pa.string(),
    }
)


class Feed(Protocol):
    def fetch(self, windows: DataFrame) -> DataFrame:
        """Fetch each window and return one row per attempt, with fetched_at, http_status, error_text and body."""


def key_from_environment() -> str | None:
    """Read the API key from the executor's environment. On a cluster, set ``spark.executorEnv.CLOSEPASS_API_KEY``."""
    return os.environ.get(API_KEY_ENV_VAR)


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return the status and body. Raises if no complete response is received."""
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class FeedClient:
    """Rate-limited feed client. ``url`` may contain ``{feed_id}``; the window and API key go in the query string."""

    url: str
    parallel_requests: int = 8
    # Rate limit across all tasks, including retries.
    requests_per_second: float = 10.0
    timeout_seconds: float = 30.0
    retries: int = 1
    retry_delay_seconds: float = 5.0
    get: Callable[[str, float], tuple[int, str]] = http_get
    read_key: Callable[[], str | None] = key_from_environment

    def fetch(self, windows: DataFrame) -> DataFrame:
        """Fetch each (run_id, feed_id, start_date, end_date) and return one row per attempt, including failures.

        Every action on the result calls the feed again, so write it out before using it.
        """
        windows = windows.select(*_WINDOW_COLUMNS)
        return (
            windows.repartition(self.parallel_requests, "run_id")
            .sortWithinPartitions("feed_id", "end_date")
            .mapInArrow(
                self._fetch_batches, f"{windows.schema.toDDL()}, {_RESPONSE_DDL}"
            )
        )

    def attempts(
        self, feed_id: int, start_date: date, end_date: date
    ) -> Iterator[dict]:
        """Request one window, retrying transient failures. Yield each response with the API key redacted."""
        api_key = self.read_key()
        if not api_key:
            yield _build_response(None, MISSING_API_KEY_ERROR, None)
            return
        base_url = self.url.format(feed_id=feed_id)
        query = urlencode(
            {"start_date": start_date, "end_date": end_date, "api_key": api_key}
        )
        url = f"{base_url}{'&' if '?' in base_url else '?'}{query}"
        for attempt in range(self.retries + 1):
            if attempt:
                time.sleep(self.retry_delay_seconds)
            status, error, body = self._paced_request(url)
            yield _build_response(
                status, _redact_api_key(error, api_key), _redact_api_key(body, api_key)
            )
            if status is not None and status < 500 and status != 429:
                return

    def _paced_request(self, url: str) -> tuple[int | None, str | None, str | None]:
        """Send a request and return (status, error, body), throttled to this task's share of the rate limit."""
        next_request_at = (
            time.monotonic() + self.parallel_requests / self.requests_per_second
        )
        try:
            status, body = self.get(url, self.timeout_seconds)
            return status, f"status {status} at {url}" if status >= 400 else None, body
        except (OSError, HTTPException) as error:
            return None, f"no answer from {url} ({error})", None
        finally:
            time.sleep(max(0.0, next_request_at - time.monotonic()))

    def _fetch_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield responses in small batches to limit memory use, since response bodies are large."""
        for batch in batches:
            schema = pa.unify_schemas([batch.schema, _RESPONSE_ARROW_SCHEMA])
            for start in range(0, len(batch), _WINDOWS_PER_BATCH):
                responses = [
                    window | response
                    for window in batch.slice(start, _WINDOWS_PER_BATCH).to_pylist()
                    for response in self.attempts(
                        window["feed_id"], window["start_date"], window["end_date"]
                    )
                ]
                yield pa.RecordBatch.from_pylist(responses, schema)


def _build_response(status: int | None, error: str | None, body: str | None) -> dict:
    now = datetime.now(UTC).replace(tzinfo=None)
    return {"fetched_at": now, "http_status": status, "error_text": error, "body": body}


def _redact_api_key(text: str | None, key: str) -> str | None:
    """Redact the API key, since error messages and a body's pagination links include the request URL."""
    return text and text.replace(f"api_key={quote_plus(key)}", "api_key=***")
