"""Tests for incremental updates to streaming views across micro-batches."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from closepass.sources.tables import Table
from closepass.streaming import enrichment, partials
from closepass.streaming.archive import replay_safe_raw_archive
from closepass.streaming.job import StreamSettings
from closepass.streaming.lateness import stream_late_messages
from closepass.streaming.repeats import stream_distinct_records, stream_rule_alerts
from closepass.streaming.responses import stream_run_response_match
from closepass.streaming.sessions import stream_listing_sessions
from closepass.streaming.status import stream_daily_hazard_counts, stream_object_tracker
from tests.builders import (
    START,
    time_at,
    labelled_record,
    message,
    record,
    response,
    run,
    stored_row,
)
from tests.compare import get_query_plan, to_tuples, list_files_by_write


@pytest.fixture
def after(spark, data, output):
    """Return a function that appends input rows, runs a job and returns its sorted result."""
    return lambda job, **tables: sorted(
        to_tuples(job(spark, data(**tables), StreamSettings(output)))
    )


def names_per_batch(spark, path):
    batch_dfs = (
        spark.read.parquet(*(f"{path}/{file}" for file in files))
        for files in list_files_by_write(path)
    )
    return [sorted(row.name for row in batch_df.collect()) for batch_df in batch_dfs]


def test_deduplication_emits_only_new_or_revised_records(spark, output, after):
    after(
        stream_distinct_records,
        topic_messages=[message(0, record("a")), message(1, record("b"))],
    )
    much_later = time_at(days=400)
    second_batch = [
        message(2, labelled_record(record("a")), sent_at=much_later),
        message(3, record("b", speed=9.0)),
    ]
    after(stream_distinct_records, topic_messages=second_batch)
    assert names_per_batch(spark, f"{output}/distinct_records") == [["a", "b"], ["b"]]


def test_alert_is_emitted_only_in_first_matching_batch(spark, output, after):
    near, far = {"distance": 1e5}, {"distance": 1e8}
    first_batch = [message(0, record("a", **near)), message(1, record("b", **far))]
    after(
        stream_rule_alerts,
        topic_messages=first_batch,
        alert_rules=[{"rule_id": 1, "max_miss_km": 1e6}],
    )
    after(
        stream_rule_alerts,
        topic_messages=[
            message(2, record("a", **near)),
            message(3, record("b", **near)),
        ],
    )
    assert names_per_batch(spark, f"{output}/alerts") == [["a"], ["b"]]


def test_only_changed_objects_are_emitted(spark, output, after):
    deliveries = [
        message(0, record("a")),
        message(1, record("b")),
        message(2, record("b")),
    ]
    after(stream_object_tracker, topic_messages=deliveries[:2])
    after(stream_object_tracker, topic_messages=deliveries)
    assert names_per_batch(spark, f"{output}/object_updates") == [["a", "b"], ["b"]]


def test_hazard_counts_apply_revisions_and_ignore_stale_records(after):
    hazardous = record(flag=True, distance=5.0)
    non_hazardous = record(flag=False, distance=9.0)
    job = stream_daily_hazard_counts
    assert after(job, topic_messages=[message(0, hazardous)]) == [
        ("2024-02-10", 1, 1, 5.0)
    ]
    assert after(job, topic_messages=[message(1, non_hazardous)]) == [
        ("2024-02-10", 1, 0, 9.0)
    ]
    assert after(
        job, topic_messages=[message(2, hazardous, sent_at=time_at(days=-9))]
    ) == [("2024-02-10", 1, 0, 9.0)]


def test_late_message_merges_sessions_across_week_boundary(after):
    saturday = START
    midpoint = time_at(hours=36)
    tuesday = time_at(hours=72)
    first_batch = [
        message(0, record("a"), sent_at=saturday),
        message(1, record("a", flag=True), sent_at=tuesday),
    ]
    assert len(after(stream_listing_sessions, topic_messages=first_batch)) == 2
    merged_sessions = after(
        stream_listing_sessions,
        topic_messages=[message(2, record("a"), sent_at=midpoint)],
    )
    assert merged_sessions == [("a", saturday, tuesday, 3, 1)]


def test_runs_match_responses_regardless_of_arrival_order(after):
    job = stream_run_response_match
    unmatched = after(
        job, feed_runs=[run(1)], feed_responses=[response(10, None, run_id=2)]
    )
    assert unmatched == [(1, 0, True, None, None)]
    responses = [response(4, None, run_id=1), response(11, None, run_id=1)]
    matched = after(job, feed_runs=[run(2)], feed_responses=responses)
    assert matched == [(1, 1, False, 4, 240.0), (2, 1, False, 10, 600.0)]


def test_late_messages_are_detected_across_batches_and_keep_raw_value(
    spark, output, after
):
    after(stream_late_messages, topic_messages=[message(0, b"first")])
    out_of_order = [
        message(1, b"just in time", sent_at=time_at(hours=-1)),
        message(2, b"late", sent_at=time_at(hours=-2)),
    ]
    assert after(stream_late_messages, topic_messages=out_of_order) == [
        (0, 2, time_at(hours=-2), START, 7200.0)
    ]
    assert Table(spark, f"{output}/late_messages").read().first().value == b"late"


def test_out_of_order_offset_recomputes_lateness_from_that_offset_onward(after):
    assert (
        after(stream_late_messages, topic_messages=[message(0, b""), message(5, b"")])
        == []
    )
    out_of_order = [
        message(2, b"", sent_at=time_at(hours=-2)),
        message(3, b"", sent_at=time_at(hours=3)),
        message(0, b""),
    ]
    expected = [
        (0, 2, time_at(hours=-2), START, 7200.0),
        (0, 5, START, time_at(hours=3), 10800.0),
    ]
    assert after(stream_late_messages, topic_messages=out_of_order) == expected


@pytest.mark.parametrize(
    "job",
    [
        stream_daily_hazard_counts,
        stream_listing_sessions,
        stream_run_response_match,
        stream_object_tracker,
        replay_safe_raw_archive,
    ],
)
def test_single_row_batch_does_not_rewrite_existing_data(output, after, job):
    def count_rows_by_file():
        return {
            path.name: pq.read_metadata(path).num_rows
            for path in Path(output).rglob("part-*.parquet")
        }

    def run_batch(ids):
        after(
            job,
            topic_messages=[message(n, record(str(n))) for n in ids],
            feed_runs=list(map(run, ids)),
        )

    run_batch(range(200))
    existing_files = count_rows_by_file()
    run_batch([200])
    assert (
        1
        <= sum(
            row_count
            for name, row_count in count_rows_by_file().items()
            if name not in existing_files
        )
        <= 2
    )


def test_single_row_batch_reads_only_matching_object_history(after, monkeypatch):
    original_with_history = enrichment.with_history
    history_reads = []

    def spy_with_history(messages, history):
        history_reads.append(
            (
                history.count(),
                len(history.inputFiles()),
                "EqualTo(name,7)" in get_query_plan(history),
            )
        )
        return original_with_history(messages, history)

    monkeypatch.setattr(enrichment, "with_history", spy_with_history)
    history_rows = [stored_row(str(number), "2023-01-01") for number in range(200)]
    (row,) = after(
        enrichment.stream_history_enrichment,
        stored_approaches=history_rows,
        topic_messages=[message(0, record("7"))],
    )
    assert row[4] == 1 and history_reads == [(1, 1, True)]


def test_compaction_drops_responses_merged_into_their_run(
    spark, output, after, monkeypatch
):
    monkeypatch.setattr(partials, "MAX_WRITES", 3)
    job = stream_run_response_match
    for minute in (1, 2, 30):
        after(job, feed_responses=[response(minute, None, run_id=1)])
    assert after(job, feed_runs=[run(1)]) == [(1, 2, False, 1, 60.0)]
    assert spark.read.parquet(f"{output}/run_events").count() == 1
