from datetime import date, datetime

from closepass.plans.ingest.fetch import fetch_and_store_responses
from closepass.plans.ingest.runs import (
    backfill_request_plan,
    catchup_run_plan,
    request_windows,
    start_due_runs,
)
from closepass.plans.monitoring.reconciliation import stage_reconciliation
from closepass.sources.dataset import read_table
from closepass.sources.feed_client import FeedClient
from closepass.streaming.consumer import feed_to_table
from closepass.streaming.job import StreamSettings
from tests.builders import (
    time_at,
    feed_document,
    feed_from_records,
    record,
    response,
    run,
)
from tests.compare import assert_same_rows, to_tuples


def test_request_window_covers_run_date_and_previous_seven_days(spark, data):
    (window,) = request_windows(
        spark, data(feed_runs=[run(1, datetime(2024, 3, 3, 23, 59))])
    ).collect()
    assert window.request_query == "start_date=2024-02-25&end_date=2024-03-03"


def test_backfill_request_spans_covered_days_to_include_next_gap(spark, data):
    def make_response(start_day, end_day, body=None):
        return response(
            start_day,
            body or feed_document({}),
            date(2024, 1, end_day),
            start_date=date(2024, 1, start_day),
        )

    data_dir = data(
        feed_responses=[
            make_response(1, 20, body="{}"),
            make_response(2, 7),
            make_response(10, 19),
        ]
    )
    expected = [
        (1, date(2024, 1, day), date(2024, 1, day + 7), missing_days)
        for day, missing_days in [(1, 2), (9, 1), (20, 1)]
    ]
    assert_same_rows(backfill_request_plan(spark, data_dir), expected)


def test_started_runs_match_due_runs_in_plan(spark, any_dir):
    due_df = (
        catchup_run_plan(spark, any_dir)
        .where("due_without_catchup")
        .select("feed_id", "run_date")
    )
    assert_same_rows(
        start_due_runs(spark, any_dir).selectExpr("feed_id", "date(execution_ts)"),
        to_tuples(due_df),
    )


def test_missed_days_are_backfilled_only_with_catchup_and_no_day_runs_twice(
    spark, data
):
    data_dir = data(feed_runs=[run(7), run(8, time_at(days=9), feed_id=2)])

    def start_runs(**options):
        return start_due_runs(
            spark, data_dir, data_dir, time_at(days=3).date(), **options
        ).select("execution_ts", "run_type")

    assert_same_rows(start_runs(), [(time_at(days=3), "scheduled")])
    assert_same_rows(
        start_runs(catchup=True),
        [(time_at(days=1), "backfill"), (time_at(days=2), "backfill")],
    )
    assert_same_rows(start_runs(catchup=True), [])
    assert (
        read_table(spark, data_dir, "feed_runs").select("run_id").distinct().count()
        == 5
    )


def test_new_feed_runs_end_to_end_from_empty_directory(spark, output):
    body = feed_from_records(record())
    # The URL and API key are dummy values.
    client = FeedClient(
        "https://feed.example.invalid",
        1,
        get=lambda *_: (200, body),
        read_key=lambda: "made-up",
    )

    start_due_runs(spark, output, output, date(2024, 2, 10), new_feed=1)
    fetch_and_store_responses(read_table(spark, output, "feed_runs"), client, output)
    assert_same_rows(
        feed_to_table(spark, output, StreamSettings(output)).drop("id"),
        [tuple(record().values())],
    )
    assert_same_rows(
        stage_reconciliation(spark, output),
        [("(2020 AB1)", "2024-02-10", 1, 1, 1, "everywhere")],
    )


def test_run_recorded_in_separate_output_directory_is_not_duplicated(
    spark, data, output
):
    data_dir = data(feed_runs=[run(7)])
    runs_per_call = [
        start_due_runs(spark, data_dir, output, time_at(days=day).date()).collect()
        for day in (1, 1, 2)
    ]
    assert (
        list(map(len, runs_per_call)) == [1, 0, 1]
        and 7 < runs_per_call[0][0].run_id < runs_per_call[2][0].run_id
    )
