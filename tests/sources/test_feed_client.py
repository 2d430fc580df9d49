"""Tests for the feed client, using mocked HTTP requests and a fake API key."""

import json
import time
from datetime import date
from io import BytesIO
from unittest.mock import Mock
from urllib.error import HTTPError

import pytest

from closepass.plans.ingest import fetch
from closepass.plans.ingest.fetch import fetch_and_store_responses, live_feed_fetch
from closepass.sources import feed_client
from closepass.sources.feed_client import API_KEY_ENV_VAR, FeedClient, http_get
from tests.builders import time_at, run

URL = "https://feed.example.invalid/{feed_id}"
API_KEY = "made up/key"


def attempts(get, **settings):
    settings = {
        "requests_per_second": 1e9,
        "retry_delay_seconds": 0,
        "read_key": lambda: API_KEY,
        **settings,
    }
    return list(
        FeedClient(URL, get=get, **settings).attempts(
            7, date(2024, 9, 25), date(2024, 10, 2)
        )
    )


def test_request_includes_date_range_api_key_and_timeout(monkeypatch):
    monkeypatch.setenv(API_KEY_ENV_VAR, API_KEY)
    mock_get = Mock(return_value=(200, "{}"))
    attempts(mock_get, read_key=feed_client.key_from_environment, timeout_seconds=4)
    query = "start_date=2024-09-25&end_date=2024-10-02&api_key=made+up%2Fkey"
    mock_get.assert_called_once_with(f"https://feed.example.invalid/7?{query}", 4)


@pytest.mark.parametrize(
    ("answers", "statuses"),
    [
        ([(503, "busy"), (200, "{}")], [503, 200]),
        ([TimeoutError("slow"), (429, ""), (200, "{}")], [None, 429]),
        ([(403, "refused"), (200, "{}")], [403]),
    ],
)
def test_transient_failure_is_retried_once(answers, statuses):
    assert [
        response["http_status"] for response in attempts(Mock(side_effect=answers))
    ] == statuses


def test_missing_api_key_skips_request():
    mock_get = Mock()
    (response,) = attempts(mock_get, read_key=lambda: None)
    assert (
        response["error_text"] == "CLOSEPASS_API_KEY is not set" and not mock_get.called
    )


def test_api_key_is_masked_in_errors_and_bodies():
    (response,) = attempts(lambda url, _: (403, f'{{"self": "{url}"}}'))
    assert "made" not in str(response)
    assert "api_key=***" in response["error_text"] and "api_key=***" in response["body"]


def test_rate_limit_is_split_across_tasks():
    start_time = time.monotonic()
    attempts(Mock(return_value=(500, "")), parallel_requests=4, requests_per_second=40)
    assert time.monotonic() - start_time >= 0.2


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    http_error = HTTPError(URL, 503, "busy", {}, BytesIO(b"later \xff"))
    monkeypatch.setattr(feed_client, "urlopen", Mock(side_effect=http_error))
    assert http_get(URL, 1) == (503, "later �")


def test_stores_responses_and_errors_and_retries_only_failed_runs(spark, data):
    def fake_get(url, _):
        if "/2?" in url:
            raise ConnectionError("unreachable")
        return 200, json.dumps({"self": url})

    input_dir = data(
        feed_runs=[
            run(1),
            run(2, time_at(days=1)),
            run(3, feed_id=2),
            run(4, api_key_set=False),
        ]
    )
    runs_df = spark.read.parquet(f"{input_dir}/feed_runs.parquet")
    client = FeedClient(
        URL, 2, 1e9, retry_delay_seconds=0, get=fake_get, read_key=lambda: API_KEY
    )
    fetch_and_store_responses(runs_df, client, input_dir)
    responses = (
        fetch_and_store_responses(runs_df, client, input_dir)
        .orderBy("run_id")
        .collect()
    )

    assert [(row.run_id, row.http_status) for row in responses] == [
        (1, 200),
        (2, 200),
        *[(3, None)] * 4,
    ]
    assert len({row.response_id for row in responses}) == 6
    assert json.loads(responses[1].body)["self"].endswith(
        "/1?start_date=2024-02-04&end_date=2024-02-11&api_key=***"
    )


def test_403_is_not_retried_and_malformed_response_is_retried_up_to_max_attempts(
    spark, data, monkeypatch
):
    monkeypatch.setattr(fetch, "MAX_ATTEMPTS", 2)
    input_dir = data(feed_runs=[run(1), run(2, feed_id=2)])
    client = FeedClient(
        URL,
        1,
        1e9,
        get=lambda url, _: (403, "") if "/1?" in url else (200, "{"),
        read_key=lambda: API_KEY,
    )
    for _ in range(3):
        responses_df = fetch_and_store_responses(
            spark.read.parquet(f"{input_dir}/feed_runs.parquet"), client, input_dir
        )
    assert sorted((row.run_id, row.http_status) for row in responses_df.collect()) == [
        (1, 403),
        (2, 200),
        (2, 200),
    ]


def test_job_records_error_when_executors_have_no_api_key(spark, data):
    (response,) = live_feed_fetch(spark, data(feed_runs=[run(1)]), URL).collect()
    assert (response.http_status, response.error_text) == (
        None,
        "CLOSEPASS_API_KEY is not set",
    )
