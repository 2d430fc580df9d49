"""Tests for topic reports, using manually calculated expected results. The malformed messages are synthetic."""

from datetime import date

from tests.builders import time_at, labelled_record, message, record

NULL_RECORD = (None,) * 8


def test_normalization_uses_first_format_with_non_null_field(expect):
    payloads = [
        labelled_record(record(speed=0.1), ID="7"),
        {"name": "flat", "Name": "x", "id": "m"},
        {"miss_distance": "1"},
        [1],
    ]
    expected = [
        (0, 0, "labelled", None, "7", *record(speed=0.1).values()),
        (0, 1, "flat", "m", None, None, "flat", *NULL_RECORD[2:]),
        (0, 2, "unknown", None, None, *NULL_RECORD),
        (0, 3, "unreadable", None, None, *NULL_RECORD),
    ]
    expect(
        "normalize_messages",
        expected,
        topic_messages=[message(*item) for item in enumerate(payloads)] * 2,
    )


def test_audit_distinguishes_redeliveries_offset_gaps_and_resends(expect):
    deliveries = [message(offset, {"id": "a"}) for offset in (5, 5, 6)] + [
        message(9, {"ID": "a"}),
        message(11, None),
    ]
    deliveries += [
        message(2**40, {"id": "a"}, partition=1, sent_at=time_at(seconds=-1))
    ]
    expected = [(0, 5, 4, 5, 11, 2, 3, 2), (1, 1, 1, 2**40, 2**40, 0, 0, 0)]
    expect("topic_partition_audit", expected, topic_messages=deliveries)


def test_consumer_lag_handles_offset_gaps_and_rewinds(expect):
    commits = [
        {
            "commit_id": commit_id,
            "partition_id": partition,
            "next_offset": offset,
            "committed_at": time_at(seconds=4.5),
        }
        for commit_id, (partition, offset) in enumerate(
            [(0, 3), (0, 7), (0, 4), (1, 9)]
        )
    ]
    expected = [
        (0, 0, None, None, 3, 0),
        (1, 0, 5, -0.5, 1, 0),
        (2, 0, 3, 1.5, 2, 1),
        (3, 1, None, None, 0, 0),
    ]
    deliveries = [
        message(offset, None, sent_at=time_at(seconds=offset))
        for offset in (3, 5, 5, 8)
    ]
    expect(
        "consumer_lag_history",
        expected,
        topic_messages=deliveries,
        offset_commits=commits,
    )


def test_key_drift_is_case_sensitive_and_counts_keys_with_null_values(expect):
    first_day_messages = [
        message(*item)
        for item in enumerate([{"name": None, "Name": {"date": 1}}, {}, b"{"])
    ]
    expected = [
        (date(2024, 2, 10), "name", 1, 0.5, True, True),
        (date(2024, 2, 10), "Name", 1, 0.5, False, True),
        (date(2024, 2, 11), "name", 1, 1.0, True, False),
    ]
    next_day_message = message(3, {"name": 1}, sent_at=time_at(days=1))
    expect(
        "message_key_drift",
        expected,
        topic_messages=[*first_day_messages, first_day_messages[0], next_day_message],
    )


def test_precision_loss_counts_overflow_and_rounding_separately(expect):
    distances = [-16777217, 0.5, 0.5, 1e39, None]
    deliveries = [
        message(offset, {"miss_distance": distance})
        for offset, distance in enumerate(distances)
    ] * 2
    missing_measures = [
        "estimated_diameter_min",
        "estimated_diameter_max",
        "relative_velocity",
    ]
    expected = [
        ("miss_distance", 3, 1, 1, 1.0, 1 / 3),
        *((measure, 0, 0, 0, None, None) for measure in missing_measures),
    ]
    expect("float_precision_loss", expected, topic_messages=deliveries)


def test_traffic_window_includes_start_and_counts_redeliveries(expect):
    deliveries = [
        message(0, b"{}"),
        message(0, b"{}"),
        message(1, None, sent_at=time_at(microseconds=-1)),
    ]
    windows = [
        (-60, 1, 0, 1),
        (-45, 3, 4, 1),
        (-30, 3, 4, 1),
        (-15, 3, 4, 1),
        (0, 2, 4, 0),
    ]
    expected = [(time_at(minutes=start), *counts) for start, *counts in windows]
    expect("stream_traffic_windows", expected, topic_messages=deliveries)
