from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

from closepass.plans.monitoring.estimates import (
    PERCENTILES,
    approx_already_stored,
    approx_frequent_names,
    approx_measure_quantiles,
    approx_rolling_distinct_objects,
    rolling_estimates,
)
from closepass.schemas import MEASURES
from closepass.sources.tables import Table
from tests import by_hand
from tests.builders import read_rows, stored_row
from tests.compare import assert_same_rows, to_tuples


def test_approx_distinct_counts_are_within_five_percent(spark, large_or_awkward_dir):
    names_by_day = {}
    for name, day in by_hand.copies_by_approach(large_or_awkward_dir):
        names_by_day.setdefault(by_hand.parse_iso_date(day), set()).add(name)
    estimates = (
        approx_rolling_distinct_objects(spark, large_or_awkward_dir)
        .orderBy("day")
        .collect()
    )

    assert [row.day for row in estimates] == sorted(names_by_day)
    cumulative_names = set()
    for row in estimates:
        cumulative_names |= names_by_day[row.day]
        window_names = set().union(
            *(
                names_by_day.get(row.day - timedelta(days_back), ())
                for days_back in range(30)
            )
        )
        assert abs(row.objects_30_days - len(window_names)) <= 0.05 * len(window_names)
        assert abs(row.objects_to_date - len(cumulative_names)) <= 0.05 * len(
            cumulative_names
        )


def test_estimates_ignore_duplicates_and_are_reproducible_from_stored_sketches(
    spark, data, output
):
    rows = [stored_row(f"object {i}", f"2024-01-0{1 + i % 2}") for i in range(80_000)]
    expected = to_tuples(
        approx_rolling_distinct_objects(spark, data(stored_approaches=rows))
    )
    approx_rolling_distinct_objects(spark, data(stored_approaches=rows[::-3]), output)
    sketches_df = Table(spark, f"{output}/daily_sketches").read()
    assert_same_rows(rolling_estimates(sketches_df), expected)
    assert all(len(row.sketch) < 140_000 for row in sketches_df.collect())


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, large_or_awkward_dir
):
    rows = read_rows(large_or_awkward_dir, "stored_approaches")
    values = {
        measure: sorted(filter(None, (by_hand.valid(row[measure]) for row in rows)))
        for measure in MEASURES
    }
    estimates = approx_measure_quantiles(spark, large_or_awkward_dir).collect()

    assert len({(row.measure, row.percentile) for row in estimates}) == len(
        MEASURES
    ) * len(PERCENTILES)
    for measure, percentile, count, estimate in estimates:
        min_rank = bisect_left(values[measure], estimate) + 1
        max_rank = bisect_right(values[measure], estimate)
        tolerance = 0.002 * count + 1
        assert count == len(values[measure]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_finds_all_frequent_names_with_exact_counts(spark, large_or_awkward_dir):
    counts = Counter(
        row["name"] for row in read_rows(large_or_awkward_dir, "stored_approaches")
    )
    del counts[None]
    total = counts.total()
    expected = [
        (name, count, total) for name, count in counts.items() if count >= 0.002 * total
    ]
    assert_same_rows(approx_frequent_names(spark, large_or_awkward_dir), expected)


def test_membership_filter_has_no_false_negatives_and_few_false_positives(
    spark, large_or_awkward_dir
):
    records = map(
        by_hand.either_record, by_hand.messages(large_or_awkward_dir).values()
    )
    message_counts = Counter(
        (name, day)
        for day, name, *_ in records
        if name is not None and by_hand.parse_iso_date(day)
    )
    new_keys = (
        message_counts.keys() - by_hand.copies_by_approach(large_or_awkward_dir).keys()
    )
    results = approx_already_stored(spark, large_or_awkward_dir).collect()

    assert {(row.name, row.date): row.messages for row in results} == message_counts
    reported_new_keys = {
        (row.name, row.date) for row in results if not row.maybe_stored
    }
    assert (
        reported_new_keys <= new_keys
        and len(new_keys - reported_new_keys) <= 0.02 * len(new_keys) + 3
    )
