"""Producer tests. The malformed and failed responses are synthetic."""

from datetime import date, timedelta

import pytest

from closepass.plans.ingest.changes import publish_changes_only
from closepass.plans.ingest.producer import daily_feed_to_topic, runs_to_topic
from closepass.plans.maintenance.compaction import compact_with_stable_ids
from closepass.schemas import QUOTED_MEASURES
from closepass.sources.tables import Table
from closepass.sources.topics import FolderTopic
from closepass.streaming.consumer import (
    feed_to_table,
    live_broker_to_store,
    records_to_table,
)
from closepass.streaming.job import StreamSettings
from tests import by_hand
from tests.builders import (
    time_at,
    feed_document,
    feed_from_records,
    listing,
    read_rows,
    record,
    response,
    run,
)
from tests.compare import assert_same_rows, without_random_ids

BROKEN_FEED = feed_document(
    {"2024-02-10": [listing(record()), listing(record(), close_approach_data=[])]}
)


def test_all_listings_in_valid_response_are_published_unchanged(spark, any_dir):
    expected = [
        tuple(
            value if field in QUOTED_MEASURES else by_hand.coerce_field(field, value)
            for field, value in payload.items()
        )
        for row in read_rows(any_dir, "feed_responses")
        for payload in by_hand.published_values(row)
    ]
    assert_same_rows(without_random_ids(daily_feed_to_topic(spark, any_dir)), expected)


def test_each_run_stores_listings_from_latest_response_for_its_window(spark, any_dir):
    responses = sorted(
        read_rows(any_dir, "feed_responses"),
        key=lambda row: (row["fetched_at"], row["response_id"]),
    )
    latest_by_window = {
        (row["feed_id"], row["start_date"], row["end_date"]): row for row in responses
    }
    expected = []
    for row in read_rows(any_dir, "feed_runs"):
        run_date = row["execution_ts"].date()
        if row["api_key_set"] and (
            latest_response := latest_by_window.get(
                (row["feed_id"], run_date - timedelta(7), run_date)
            )
        ):
            for payload in by_hand.published_values(latest_response):
                expected.append(
                    by_hand.round_to_float32(
                        by_hand.coerce_quoted_field(*item) for item in payload.items()
                    )
                )
    assert_same_rows(without_random_ids(feed_to_table(spark, any_dir)), expected)


def test_failed_and_dropped_responses_are_logged_without_blocking_valid_ones(
    spark, data, output
):
    responses = [
        response(1, feed_from_records(record("sent"))),
        response(2, BROKEN_FEED),
        response(3, feed_from_records(record("stale")), http_status=503),
        response(4, None, http_status=None),
        response(5, "<html>"),
        response(6, "{}"),
    ]
    published_df = daily_feed_to_topic(spark, data(feed_responses=responses), output)
    assert [row.name for row in published_df.collect()] == ["sent"]
    assert_same_rows(
        Table(spark, f"{output}/response_outcomes").read().drop("listings"),
        enumerate(
            [
                "published",
                "broken_listing",
                "http_error",
                "network_error",
                "unreadable",
                "empty",
            ],
            1,
        ),
    )


def test_single_run_date_can_be_published_and_is_not_republished(
    spark, data, output, tmp_path
):
    data_dir = data(
        feed_responses=[
            response(day, feed_from_records(record(f"day {day}")), date(2024, 2, day))
            for day in (11, 12)
        ]
    )
    topic = str(tmp_path / "elsewhere")
    single_day_df = daily_feed_to_topic(
        spark, data_dir, output, topic, run_date=date(2024, 2, 12)
    )
    assert [row.name for row in single_day_df.collect()] == ["day 12"]
    assert_same_rows(
        daily_feed_to_topic(spark, data_dir, output, topic).select("name"),
        [("day 11",), ("day 12",)],
    )


def test_unpublished_runs_are_reported_once_with_reason(spark, data, output):
    data_dir = data(
        feed_runs=[
            run(1),
            run(2, api_key_set=False),
            run(3, time_at(days=1)),
            run(4, feed_id=2),
        ],
        feed_responses=[
            response(1, feed_from_records(record(), record())),
            response(2, feed_from_records(record()), feed_id=2),
            response(3, None, feed_id=2, http_status=500),
        ],
    )
    expected = [
        (1, 1, "published", 2),
        (2, None, "no_key", 0),
        (3, None, "no_answer", 0),
        (4, 3, "http_error", 0),
    ]
    for _ in range(2):
        assert_same_rows(runs_to_topic(spark, data_dir, output), expected)

    data(
        feed_responses=[
            response(4, feed_from_records(record())),
            response(5, feed_from_records(record()), feed_id=2),
        ]
    )
    assert_same_rows(
        runs_to_topic(spark, data_dir, output), [*expected, (4, 5, "published", 1)]
    )


def test_incremental_run_publishes_only_new_changes(spark, data, output):
    data_dir = data(
        feed_responses=[
            response(1, feed_from_records(record())),
            response(2, feed_from_records(record())),
        ]
    )
    publish_changes_only(spark, data_dir, output)
    data(
        feed_responses=[
            response(3, feed_from_records(record(speed=None))),
            response(4, feed_from_records(record(speed=None))),
        ]
    )
    published_df = publish_changes_only(spark, data_dir, output).select(
        "revision", "change_type", "response_id"
    )
    assert_same_rows(published_df, [(1, "new", 1), (2, "revised", 3)])


def test_pipeline_ingests_late_response_without_duplicating_rows(spark, data, output):
    data_dir = data(
        feed_runs=[run(1), run(2, time_at(days=1))],
        feed_responses=[response(1, feed_from_records(record("first")))],
    )
    (initial_row,) = feed_to_table(spark, data_dir, StreamSettings(output)).collect()
    data(
        feed_responses=[
            response(2, feed_from_records(record("late")), time_at(days=1).date())
        ]
    )
    existing_row, late_row = (
        feed_to_table(spark, data_dir, StreamSettings(output)).orderBy("name").collect()
    )
    assert existing_row == initial_row and late_row.name == "late"


@pytest.mark.parametrize("consume", [records_to_table, live_broker_to_store])
def test_revision_order_is_preserved_within_a_batch(spark, data, output, consume):
    originals, revisions = (
        [record(str(i), distance=distance) for i in range(200)]
        for distance in (1.0, 2.0)
    )
    responses = [
        response(1, feed_from_records(*originals)),
        response(
            2, feed_from_records(*originals[:50], *revisions), time_at(days=1).date()
        ),
    ]
    runs_to_topic(
        spark,
        data(feed_runs=[run(1), run(2, time_at(days=1))], feed_responses=responses),
        output,
    )
    consume(spark, output, StreamSettings(output))
    assert [
        row.miss_distance for row in compact_with_stable_ids(spark, output).collect()
    ] == [2.0] * 200


def test_out_of_order_response_does_not_revert_newer_revision(spark, data, output):
    def make_response(response_id, distance, *extra_records):
        return response(
            response_id,
            feed_from_records(record("a", distance=distance), *extra_records),
        )

    publish_changes_only(
        spark,
        data(feed_responses=[make_response(2, 2.0), make_response(3, 3.0)]),
        output,
    )
    data_dir = data(
        feed_responses=[
            make_response(1, 1.0, record("b")),
            make_response(4, 3.0),
            make_response(5, 5.0),
        ]
    )
    published_df = publish_changes_only(spark, data_dir, output).select(
        "name", "revision", "change_type", "miss_distance"
    )
    assert_same_rows(
        published_df,
        [
            ("a", 1, "new", 2.0),
            ("a", 2, "revised", 3.0),
            ("a", 3, "revised", 5.0),
            ("b", 1, "new", 7e6),
        ],
    )


@pytest.mark.parametrize(
    "job", [daily_feed_to_topic, runs_to_topic, publish_changes_only]
)
def test_crash_between_publishing_and_logging_does_not_duplicate_messages(
    spark, data, output, monkeypatch, job
):
    data_dir = data(
        feed_runs=[run(1)], feed_responses=[response(1, feed_from_records(record()))]
    )
    topic = f"{output}_topic"
    original_publish = FolderTopic.publish

    def publish_then_fail(*args):
        original_publish(*args)
        raise OSError("the job died")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="the job died"):
        patch.setattr(FolderTopic, "publish", publish_then_fail)
        job(spark, data_dir, output, topic)
    assert (
        job(spark, data_dir, output, topic).count()
        == spark.read.parquet(topic).count()
        == 1
    )


@pytest.mark.parametrize(
    "job", [daily_feed_to_topic, runs_to_topic, publish_changes_only]
)
def test_explicit_topic_requires_output_directory(spark, empty_dir, output, job):
    with pytest.raises(ValueError, match="Name an output folder"):
        job(spark, empty_dir, topic=output)
