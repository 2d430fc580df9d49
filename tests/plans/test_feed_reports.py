"""Tests for the feed reports against hand-computed expected results. The invalid responses are synthetic."""

from datetime import date

from tests.builders import (
    time_at,
    feed_document,
    approach_entry,
    feed_from_records,
    listing,
    message,
    record,
    response,
    run,
    stored_row,
)

DAY = "2024-02-10"


def test_date_counts_keep_malformed_date_keys_and_use_inclusive_window(expect):
    listings_by_date = {
        "2024-02-02": [],
        "2024-02-03": None,
        DAY: [listing(record(flag=True))] * 2 + [{}],
        "10.02.2024": [{}],
    }
    responses = [
        response(1, feed_document(listings_by_date)),
        response(2, feed_document(listings_by_date), http_status=400),
        response(3, "{}"),
    ]
    counts = [
        ("2024-02-02", 0, 0, False),
        ("2024-02-03", 0, 0, True),
        (DAY, 3, 2, True),
        ("10.02.2024", 1, 0, False),
    ]
    expect("feed_date_counts", [(1, *row) for row in counts], feed_responses=responses)


def test_listing_validation_rejects_missing_key_but_allows_explicit_null(expect):
    null_speed_listing = listing(record(speed=None))
    non_numeric_listing = listing(record(speed="n/a"), id=None)
    listings_per_response = [
        [null_speed_listing, non_numeric_listing],
        [null_speed_listing, listing(record(), estimated_diameter=None)],
        [],
    ]
    responses = [
        response(i, feed_document({DAY: listings}))
        for i, listings in enumerate(listings_per_response)
    ] + [response(3, "[]")]
    expected = [(0, 2, 0, 1, "publish"), (1, 2, 1, 1, "drop"), (2, 0, 0, 0, "empty")]
    expect("validate_feed_documents", expected, feed_responses=responses)


def test_flatten_selects_first_entry_and_preserves_precision(expect):
    first = record("a", distance=7580603.623832072)
    closer = record("a", distance=1.0)
    listings = [
        listing(
            first, close_approach_data=[approach_entry(first), approach_entry(closer)]
        ),
        listing(first, close_approach_data=[]),
    ]
    expected = [
        (1, 0, "7001", DAY, "a", 0.125, 0.25, False, DAY, 8.5, 7580603.623832072, True),
        (1, 1, "7001", DAY, "a", 0.125, 0.25, False, None, None, None, False),
    ]
    expect(
        "flatten_feed_objects",
        expected,
        feed_responses=[response(1, feed_document({DAY: listings}))],
    )


def test_closest_entry_tie_resolves_to_first_valid_entry_of_latest_listing(expect):
    entries = [
        approach_entry(record(distance=distance)) for distance in (0.0, "n/a", 5.0, 5.0)
    ]
    latest_body = feed_document(
        {
            "odd": [
                listing(record("a")),
                listing(record("a"), close_approach_data=entries),
            ]
        }
    )
    distance_flag_pairs = [(0.0, False), (None, False), (5.0, True), (5.0, False)]
    expected = [
        ("a", "odd", position, DAY, 8.5, *pair)
        for position, pair in enumerate(distance_flag_pairs)
    ]
    expect(
        "all_approach_entries",
        expected,
        feed_responses=[
            response(1, feed_from_records(record("a", "odd"))),
            response(2, latest_body),
        ],
    )


def test_snapshot_sync_soft_deletes_only_covered_dates_and_restores_relisted_records(
    expect,
):
    responses = [
        response(
            1,
            feed_from_records(
                record("gone"), record("back"), record("unasked", "2024-02-11")
            ),
        ),
        response(2, feed_document({DAY: []}), http_status=500),
        response(3, feed_document({})),
        response(4, feed_document({"2024-02-11": []}), date(2024, 2, 18)),
        response(5, feed_document({DAY: []}), feed_id=2),
        response(6, feed_document({"2024-02-11": []}), date(2024, 2, 17)),
        response(7, feed_from_records(record("back"))),
    ]
    expected = [(1, "gone", DAY, 1, 6, False), (1, "back", DAY, 7, None, True)]
    expect("sync_feed_snapshots", expected, feed_responses=responses)


def test_run_outcome_uses_last_attempt_and_masks_api_key(expect):
    runs = [
        run(1, started_at=None, api_key_set=False),
        run(2, api_key_set=False),
        *map(run, range(3, 9)),
    ]
    responses = [
        response(4, feed_from_records(record(), record())),
        response(3, None, run_id=4, http_status=500),
        response(
            5,
            feed_from_records(record()),
            http_status=400,
            error_text="?api_key=made-up&a=1 api_key=too",
        ),
        response(6, None, http_status=None),
        response(7, "{"),
        response(8, feed_document({DAY: []})),
    ]
    expected = [
        (1, 0, "not_started", 0, None),
        (2, 0, "no_key", 0, None),
        (3, 0, "no_response", 0, None),
    ]
    expected += [
        (4, 2, "ok", 2, None),
        (5, 1, "http_error", 0, "?api_key=***&a=1 api_key=***"),
    ]
    expected += [
        (6, 1, "network_error", 0, None),
        (7, 1, "unreadable", 0, None),
        (8, 1, "empty", 0, None),
    ]
    expect("run_fetch_outcomes", expected, feed_runs=runs, feed_responses=responses)


def test_outage_ends_at_next_successful_response_from_same_feed(expect):
    responses = [
        response(1, "<html>"),
        response(2, "{}", run_id=1, http_status=503),
        response(3, "{}", feed_id=2),
        response(4, "{}", fetched_at=time_at(days=2, seconds=60.5)),
        response(5, None, fetched_at=time_at(days=2, seconds=60.5), http_status=None),
    ]
    recovered_at = time_at(days=2, seconds=60.5)
    expected = [
        (1, 1, time_at(minutes=1), 2, 1, recovered_at, 172800.5),
        (1, 5, recovered_at, 1, 1, None, None),
    ]
    expect("feed_outage_spells", expected, feed_responses=responses)


def test_lookback_yield_counts_records_new_to_each_feed_by_day_offset(expect):
    responses = [
        response(1, feed_from_records(record("a"), record("b", speed=None))),
        response(
            2,
            feed_from_records(
                record("a", speed=9.0),
                record("b", speed=None),
                record("c"),
                record("c"),
            ),
            date(2024, 2, 11),
        ),
        response(
            3, feed_from_records(record("a"), record(None)), date(2024, 2, 9), feed_id=2
        ),
    ]
    expect(
        "lookback_yield",
        [(0, 2, 2, 0, 0.0), (1, 4, 1, 1, 0.5), (-1, 1, 1, 0, 0.0)],
        feed_responses=responses,
    )


def test_feed_agreement_compares_latest_distance_and_flag_ignoring_nulls(expect):
    feed_1_records = [
        record("far", distance=3.0),
        record("flagged", flag=True),
        record("unsure", flag=None, distance=None),
    ]
    feed_2_records = [
        record("far", distance=4.0),
        record("flagged"),
        record("unsure"),
        record("alone"),
    ]
    responses = [
        response(1, feed_from_records(*feed_2_records[:3])),
        response(2, feed_from_records(*feed_1_records)),
        response(3, feed_from_records(*feed_2_records), feed_id=2),
    ]
    expected = [
        ("far", DAY, 2, 0, 2, 3.0, 4.0, 0.25, True),
        ("flagged", DAY, 2, 1, 1, 7e6, 7e6, 0.0, True),
        ("unsure", DAY, 2, 0, 1, 7e6, 7e6, 0.0, False),
    ]
    expect("feed_agreement", expected, feed_responses=responses)


def test_latency_is_measured_from_first_listing_and_may_be_negative(expect):
    expect(
        "stage_latency",
        [(date(2024, 2, 10), 3, 2, 90.0, 120.0, 1, -60.0, -60.0)],
        feed_responses=[
            response(
                minute, feed_from_records(record("a"), record("b"), record("lost"))
            )
            for minute in (1, 9)
        ],
        topic_messages=[
            message(n, record(name), sent_at=time_at(minutes=n))
            for n, name in enumerate("abac", start=2)
        ],
        stored_approaches=[
            stored_row("a"),
            stored_row("a", written_at=time_at(days=1)),
            stored_row("never listed"),
        ],
    )


def test_identity_groups_link_ids_and_names_transitively_in_separate_namespaces(expect):
    def make_response(response_id, *id_name_pairs):
        return response(
            response_id,
            feed_document(
                {
                    DAY: [
                        listing(record(name), id=source_id)
                        for source_id, name in id_name_pairs
                    ]
                }
            ),
        )

    responses = [
        make_response(1, ("9", "z"), ("10", "z"), ("z", "9")),
        make_response(2, ("10", "a"), ("10", "b"), (None, "c")),
    ]
    expected = [(name, "10", 3, 2, "b") for name in "abz"] + [("9", "z", 1, 1, "9")]
    expect("object_identity_groups", expected, feed_responses=responses)
