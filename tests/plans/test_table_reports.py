"""Tests for reports on the stored table, using manually calculated expected results."""

import math
from datetime import date, datetime, timedelta
from itertools import product

from closepass.schemas import HAZARD_FLAG
from tests.builders import START, time_at, record, stored_row

DAY = "2024-02-10"
ONLY_SPEED = {"low": None, "size": None, "distance": None}


def feb(day):
    return date(2024, 2, day)


def stored_on_day(day, name="a", **overrides):
    return stored_row(name, str(feb(day)), **overrides)


def superseded_row(name, **overrides):
    """Build an older row version, which reports must never use in place of the current one."""
    return stored_row(name, written_at=time_at(days=-1), **overrides)


def test_version_history_treats_reverted_value_as_new_version_and_nans_as_equal(expect):
    rows = [
        stored_row(speed=speed, written_at=time_at(days=day))
        for day, speed in [(0, math.nan), (1, math.nan), (2, None)]
    ]
    expected = [
        (*record(speed=math.nan).values(), 1, START, time_at(days=2), 2),
        (*record(speed=None).values(), 2, time_at(days=2), time_at(days=2), 1),
        (*record(speed=math.nan).values(), 3, time_at(days=2), None, 1),
    ]
    expect(
        "approach_version_history",
        expected,
        stored_approaches=[
            *rows,
            stored_row(speed=math.nan, written_at=time_at(days=2)),
        ],
    )


def test_as_of_validity_interval_includes_start_and_excludes_end(expect):
    cutoff = datetime(2024, 3, 1)
    after_cutoff = cutoff + timedelta(microseconds=1)
    rows = [
        stored_row("a"),
        stored_row("a", speed=9.0, written_at=cutoff),
        stored_row("too new", written_at=after_cutoff),
    ]
    rows += [stored_row("b"), stored_row("b", speed=9.0, written_at=after_cutoff)]
    expected = [
        (*record("a", speed=9.0).values(), 2, cutoff, None),
        (*record("b").values(), 1, START, after_cutoff),
    ]
    expect("approaches_as_of", expected, stored_approaches=rows)


def test_profile_separates_null_from_invalid_and_normalizes_zeros_and_nans(expect):
    names = ["a", "A", "  ", "", None, "\t"]
    speeds = [0.0, -0.0, math.nan, math.nan, 2.0, 3.0]
    days = [DAY] * 4 + ["2024-02-30", None]
    rows = [
        stored_row(*key, speed=speed, flag=None, **ONLY_SPEED)
        for *key, speed in zip(names, days, speeds)
    ]
    expected = [
        (field, 6, 1, 2, 1, None, None) for field in ("date", "close_approach_date")
    ]
    expected += [
        ("name", 6, 1, 5, 2, None, None),
        ("relative_velocity", 6, 0, 4, 4, 2.0, 3.0),
    ]
    all_null_fields = (
        "estimated_diameter_min",
        "estimated_diameter_max",
        "miss_distance",
        HAZARD_FLAG,
    )
    expected += [(field, 6, 6, 0, 0, None, None) for field in all_null_fields]
    expect("stored_column_profile", expected, stored_approaches=rows)


def test_approach_is_late_only_when_first_write_lag_exceeds_48_hours(expect):
    write_lags = [("a", -3), ("a", 99), ("b", 48), ("c", 49.5)]
    rows = [
        stored_row(name, speed=math.nan, written_at=time_at(hours=lag))
        for name, lag in write_lags
    ] + [stored_row("a")]
    expect(
        "duplication_and_freshness",
        [(feb(10), 5, 3, 4, 3, 31.5, 1)],
        stored_approaches=rows,
    )


def test_five_closest_approaches_break_ties_by_code_point(expect):
    rows = [stored_row(name, distance=192200.0, speed=-1.0) for name in "dcbaéZ"]
    rows += [superseded_row("lost", distance=1.0), stored_row("lost", distance=None)]
    expected = [
        (DAY, rank, name, 192200.0, 0.5, 0.25, None, False)
        for rank, name in enumerate("Zabcd", start=1)
    ]
    expect("closest_approaches_per_day", expected, stored_approaches=rows)


def test_weeks_end_on_sunday_and_empty_week_counts_as_zero(expect):
    rows = [
        stored_on_day(5, "b", flag=True, distance=384400.0),
        stored_on_day(11, "a", flag=True, distance=384400.0),
        stored_on_day(6, distance=1.0),
    ]
    rows += [stored_on_day(12, flag=None), stored_on_day(26, flag=True, distance=None)]
    expected = [(feb(5), 3, 2, 2, 1, "a", 384400.0, 2)]
    expected += [
        (feb(12), 1, 1, 0, 0, None, None, -2),
        (feb(26), 1, 1, 1, 0, None, None, 1),
    ]
    expect("weekly_risk_digest", expected, stored_approaches=rows)


def test_spike_detection_requires_28_day_baseline(expect):
    days = [feb(1) + timedelta(offset) for offset in range(30)]
    rows = [
        stored_row(str(n), str(day))
        for day, count in zip(days, [5] * 28 + [0, 8])
        for n in range(count)
    ]
    expected = [
        (day, 5, 5 * min(offset + 1, 8), None, None, None)
        for offset, day in enumerate(days[:28])
    ]
    expected += [
        (days[28], 0, 35, 5.0, 0.0, "silent"),
        (days[29], 8, 38, 135 / 28, math.sqrt(25 / 28), "spike"),
    ]
    expect("rolling_activity_spikes", expected, stored_approaches=rows)


def test_closest_since_matches_equal_distance_but_ignores_same_day(expect):
    approaches = [
        (1, "a", 5.0),
        (1, "b", 3.0),
        (2, "c", 9.0),
        (4, "d", 3.0),
        (5, "e", 2.0),
    ]
    rows = [
        stored_on_day(day, name, flag=True, distance=distance)
        for day, name, distance in approaches
    ] + [stored_on_day(3, distance=1.0)]
    lookbacks = [
        (None, None, True),
        (None, None, True),
        (feb(1), 1, False),
        (feb(1), 3, False),
        (None, None, True),
    ]
    expected = [
        (name, str(feb(day)), distance, *lookback)
        for (day, name, distance), lookback in zip(approaches, lookbacks)
    ]
    expect("closest_since", expected, stored_approaches=rows)


def test_catalog_uses_latest_valid_value(expect):
    rows = [
        stored_on_day(1, flag=True, size=1.0),
        stored_on_day(2, size=2.0),
        stored_on_day(3, flag=None, size=0.0),
        stored_on_day(4, "b", flag=None, **ONLY_SPEED),
    ]
    expected = [
        ("a", 3, feb(1), feb(3), 7e6, feb(1), 2.0, False, True),
        ("b", 1, feb(4), feb(4), None, None, None, None, False),
    ]
    expect("object_catalog", expected, stored_approaches=rows)


def test_flag_changes_skip_null_flags(expect):
    rows = [
        stored_on_day(day, flag=flag)
        for day, flag in enumerate([True, None, False, False, True], start=1)
    ]
    expected = [
        ("a", "2024-02-03", "2024-02-01", 2, "lowered", 1),
        ("a", "2024-02-05", "2024-02-04", 1, "raised", 2),
    ]
    expect("hazard_flag_changes", expected, stored_approaches=rows)


def test_visits_span_leap_day_and_split_on_one_day_gap(expect):
    rows = [
        stored_on_day(26, distance=None),
        stored_on_day(28),
        stored_on_day(29, distance=2.0),
        stored_row("a", "2024-03-01"),
    ]
    expected = [
        ("a", feb(26), feb(26), 1, None, None),
        ("a", feb(28), date(2024, 3, 1), 3, 2.0, 2),
    ]
    expect("object_visits", expected, stored_approaches=rows)


def test_cohorts_count_distinct_names_by_calendar_month(expect):
    rows = [
        stored_row("a", "2023-12-31"),
        stored_row("b", "2023-12-01"),
        stored_on_day(1),
        stored_on_day(2),
        stored_on_day(3, "A"),
        stored_row("A", "2023"),
    ]
    expected = [
        (date(2023, 12, 1), 0, 2, 2, 1.0),
        (date(2023, 12, 1), 2, 1, 2, 0.5),
        (feb(1), 0, 1, 1, 1.0),
    ]
    expect("discovery_cohorts", expected, stored_approaches=rows)


def test_parses_only_well_formed_designations(expect):
    expected = [
        ("(2020 AB)", "provisional", None, None, 2020, "AB"),
        ("007 (1999 X12)", "numbered", 7, None, 1999, "X12"),
    ]
    expected += [("4 Øst 2 (2001 C3)", "named", 4, "Øst 2", 2001, "C3")]
    malformed_names = [
        " (2020 AB)",
        "(2020 ab)",
        "(2020 AB)\n",
        "4  (2001 C3)",
        "4 a(b (2001 C3)",
        "9" * 19 + " (2001 C3)",
        "",
    ]
    expected += [(name, "other", None, None, None, None) for name in malformed_names]
    expect(
        "parse_designations",
        expected,
        stored_approaches=[stored_row(row[0]) for row in expected * 2]
        + [stored_row(None)],
    )


def test_cube_uses_inclusive_lower_bounds_and_distinct_object_counts(expect):
    rows = [
        stored_on_day(1, size=1.0, distance=384400.0, flag=None),
        stored_on_day(2, size=1.0, distance=7.5e6, flag=None, speed=None),
    ]
    metrics = {"near": (1, 1, 8.5), "far": (1, 1, None), "all": (2, 1, 8.5)}
    expected = [
        (*dimensions, *metrics[dimensions[1]])
        for dimensions in product(["giant", "all"], metrics, ["unknown", "all"])
    ]
    expect("size_distance_risk_cube", expected, stored_approaches=rows)


def test_equal_energies_share_rank_regardless_of_diameter_order(expect):
    rows = [
        stored_row("a", low=0.5, size=1.5, speed=2.0),
        stored_row("b", low=1.5, size=0.5, speed=2.0),
    ]
    rows += [stored_row("c", low=1.0, size=1.0, speed=1.0), stored_row("d", low=None)]
    unit_energy = 2600 * math.pi / 6 * 1e9 * 1e6 / 2 / 4.184e15
    expected = [
        ("a", DAY, 4 * unit_energy, 1, 1 / 3),
        ("b", DAY, 4 * unit_energy, 1, 1 / 3),
        ("c", DAY, unit_energy, 3, 1.0),
    ]
    expect("impact_energy_ranking", expected, stored_approaches=rows)


def test_pareto_frontier_keeps_ties_and_is_computed_per_year(expect):
    frontier = [
        ("a", DAY, 2.0, 2.0, 2.0),
        ("twin", DAY, 2.0, 2.0, 2.0),
        ("close", DAY, 1.0, 1.0, 1.0),
    ]
    frontier += [("last year", "2023-12-31", 1.0, 1.0, 9.0)]
    rows = [
        stored_row(name, day, size=size, speed=speed, distance=distance)
        for name, day, size, speed, distance in frontier
    ]
    rows += [
        stored_row("farther", size=2.0, speed=2.0, distance=3.0),
        stored_row("unknown", size=9.0, speed=None),
    ]
    expect(
        "threat_frontier",
        [(int(row[1][:4]), *row) for row in frontier],
        stored_approaches=rows,
    )


def test_rule_bounds_are_inclusive_and_reject_nulls(expect):
    rules = [
        {"hazardous_only": False},
        {"min_diameter_km": 0.25, "max_miss_km": 7e6, "min_velocity_kms": 8.5},
        {"valid_from": feb(2), "valid_to": feb(2), "object_name": "a"},
        {"hazardous_only": True},
        {"valid_from": feb(2), "valid_to": feb(1)},
    ]
    expect(
        "alert_rule_backtest",
        [
            (0, 3, 2, 2, feb(2)),
            (1, 2, 1, 2, feb(1)),
            (2, 1, 1, 1, feb(2)),
            (3, 0, 0, 0, None),
            (4, 0, 0, 0, None),
        ],
        stored_approaches=[
            stored_on_day(1),
            stored_on_day(2),
            stored_on_day(2, "A", speed=None, flag=None),
        ],
        alert_rules=[rule | {"rule_id": rule_id} for rule_id, rule in enumerate(rules)],
    )


def test_percentiles_interpolate_and_treat_null_flag_as_not_hazardous(expect):
    samples = [(1.0, None), (1.0, False), (11.0, False), (math.inf, False), (4.0, True)]
    rows = [
        stored_on_day(day, speed=speed, flag=flag, **ONLY_SPEED)
        for day, (speed, flag) in enumerate(samples, start=1)
    ]
    expected = [
        (feb(1), False, "relative_velocity", 3, 1.0, 1.0, 10.0),
        (feb(1), True, "relative_velocity", 1, 4.0, 4.0, 4.0),
    ]
    expect("monthly_measure_percentiles", expected, stored_approaches=rows)


def test_drift_handles_tied_values_and_compares_only_consecutive_months(expect):
    speeds_by_month = {"01": [1.0, 2.0, 2.0, 2.0], "02": [2.0, 3.0], "04": [9.0]}
    rows = [
        stored_row(str(index), f"2024-{month}-05", speed=speed, **ONLY_SPEED)
        for month, speeds in speeds_by_month.items()
        for index, speed in enumerate(speeds)
    ]
    expect(
        "monthly_distribution_drift",
        [("relative_velocity", feb(1), 2, 4, 0.5)],
        stored_approaches=rows,
    )


def test_size_distribution_rounds_down_and_includes_empty_bins(expect):
    rows = [
        stored_on_day(1, size=9.0),
        stored_on_day(2, size=1.0),
        stored_on_day(3, size=None),
        stored_on_day(1, "b", size=0.75),
        stored_on_day(1, "c", size=None),
    ]
    expected = [(-2, 10**-0.2, 1, 2), (-1, 10**-0.1, 0, 1), (0, 1.0, 1, 1)]
    expect("cumulative_size_distribution", expected, stored_approaches=rows)


def test_correlation_is_null_for_constant_measure_or_single_point(expect):
    rows = [
        stored_on_day(1, size=1.0, speed=100.0),
        stored_on_day(2, size=10.0, speed=1.0, flag=None),
        stored_on_day(3, flag=True, distance=None),
    ]
    size = "estimated_diameter_max"
    speed = "relative_velocity"
    distance = "miss_distance"
    null_stats = (None,) * 3
    expected = [(False, size, speed, 2, -1.0, -2.0, 2.0)]
    expected += [
        (False, size, distance, 2, *null_stats),
        (False, speed, distance, 2, *null_stats),
    ]
    expected += [
        (True, size, speed, 1, *null_stats),
        (True, size, distance, 0, *null_stats),
        (True, speed, distance, 0, *null_stats),
    ]
    expect("measure_correlations", expected, stored_approaches=rows)


CLOSE_PAIR_CHAIN = [
    stored_row("b", speed=1000.0, flag=True),
    stored_row("a", speed=999.0),
    stored_row("c", speed=1000.5),
    stored_row("apart", speed=997.0),
    stored_row("farther", speed=1000.0, distance=8e6),
    stored_on_day(11, "next day", speed=1000.0),
]


def test_lookalike_tolerance_is_inclusive(expect):
    expected = [(DAY, "a", "b", 0.001, 0.0), (DAY, "b", "c", 0.5 / 1000.5, 0.0)]
    expect("lookalike_approach_pairs", expected, stored_approaches=CLOSE_PAIR_CHAIN)


def test_fragment_families_include_transitive_matches(expect):
    expect(
        "fragment_families",
        [(DAY, name, "a", 3, 1) for name in "abc"],
        stored_approaches=CLOSE_PAIR_CHAIN,
    )


def test_estimate_stabilizes_at_start_of_last_run_of_equal_valid_values(expect):
    distances = [4.0, 2.0, 3.0, 2.0, None, 2.0]
    rows = [
        stored_row("a", distance=distance, written_at=time_at(days=day))
        for day, distance in enumerate(distances)
    ]
    rows += [
        superseded_row("slight", distance=2000.0),
        stored_row("slight", distance=2001.0),
    ]
    expect(
        "estimate_revisions",
        [("a", DAY, 4.0, 2.0, -0.5, 3, time_at(days=3))],
        stored_approaches=rows,
    )
