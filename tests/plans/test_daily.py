"""Tests for the daily job with a stubbed HTTP call. The URL and API key are dummy values."""

from datetime import UTC, date, datetime

import pytest

from closepass.plans.ingest.daily import daily_fetch_and_publish, run_daily_feeds
from closepass.sources.dataset import create_local_dataframe
from closepass.sources.feed_client import FeedClient
from tests.builders import feed_document, feed_from_records, listing, record
from tests.compare import assert_same_rows

FIRST = date(2024, 2, 10)
SECOND = date(2024, 2, 11)


def make_fake_client(responses_by_feed):
    """Build a client that returns a canned response per feed ID. An unknown feed ID fails the whole task."""

    def get(url, _):
        return responses_by_feed[int(url.partition("?")[0].rpartition("/")[2])]

    return FeedClient(
        "https://feed.example.invalid/{feed_id}",
        2,
        1e9,
        retry_delay_seconds=0,
        get=get,
        read_key=lambda: "key",
    )


def test_every_run_has_an_outcome_and_reruns_do_not_republish(spark, output):
    malformed_body = feed_document(
        {"2024-02-10": [listing(record()), {"name": "cut short"}]}
    )
    valid_body = feed_from_records(record("a"), record("b"))
    responses = {
        1: (200, valid_body),
        2: (503, valid_body),
        3: (200, "<html>"),
        4: (200, malformed_body),
        5: (200, "{}"),
        6: (200, valid_body),
    }
    feeds_df = create_local_dataframe(
        spark, feed_id=responses, run_date=[FIRST] * 5 + [SECOND]
    )
    expected = [
        (1, "published", "a"),
        (1, "published", "b"),
        (2, "failed", None),
        (3, "failed", None),
    ]
    expected += [(4, "dropped", None), (5, "empty", None)]

    assert_same_rows(
        run_daily_feeds(feeds_df, [FIRST], make_fake_client(responses), output).select(
            "feed_id", "outcome", "name"
        ),
        expected,
    )
    both_days_df = run_daily_feeds(
        feeds_df, [FIRST, SECOND], make_fake_client(responses), output
    ).select("feed_id", "outcome", "name")
    assert_same_rows(
        both_days_df,
        [*expected, *expected, (6, "published", "a"), (6, "published", "b")],
    )
    assert spark.read.parquet(f"{output}/topic_messages.parquet").count() == 6


def test_next_invocation_resumes_interrupted_run(spark, output):
    feeds_df = create_local_dataframe(spark, feed_id=[1], run_date=[FIRST])
    with pytest.raises(Exception, match="KeyError"):
        run_daily_feeds(feeds_df, [FIRST], make_fake_client({}), output)
    run_daily_feeds(
        feeds_df,
        [SECOND],
        make_fake_client({1: (200, feed_from_records(record()))}),
        output,
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/daily_outcomes"),
        [(1, FIRST, "published"), (1, SECOND, "published")],
    )


def test_job_uses_current_utc_date_and_reports_missing_api_key(spark, output):
    start_date = datetime.now(UTC).date()
    (run,) = daily_fetch_and_publish(
        spark, output, "https://feed.example.invalid", output, new_feed=3
    ).collect()
    assert (run.feed_id, run.outcome) == (
        3,
        "no_key",
    ) and start_date <= run.run_date <= datetime.now(UTC).date()
