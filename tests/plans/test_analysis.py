import math
import re
import statistics
import unicodedata
from collections import Counter
from itertools import count

import numpy as np
import pytest

from closepass.plans.analysis.names import name_variant_groups
from closepass.plans.analysis.similarity import approx_nearest_analogues
from closepass.plans.analysis.suspects import (
    clipped_velocity_outliers,
    stratified_review_sample,
)
from closepass.schemas import HAZARD_FLAG
from tests import by_hand
from tests.builders import read_rows, stored_row
from tests.compare import assert_same_rows, to_tuples


def test_name_variant_groups_match_reference(spark, any_dir):
    counts = Counter(
        row["name"] for row in read_rows(any_dir, "stored_approaches") if row["name"]
    )
    groups = {}
    for name in sorted(counts, key=lambda name: (-counts[name], name)):
        groups.setdefault(
            re.sub(r"(?a)[\s()]", "", unicodedata.normalize("NFKC", name).lower()), []
        ).append(name)
    expected = [
        (name, normalized, counts[name], len(names), names[0])
        for normalized, names in groups.items()
        if normalized and len(names) > 1
        for name in names
    ]
    assert_same_rows(name_variant_groups(spark, any_dir), expected)


def size_class(size):
    limits = {"small": 0.05, "medium": 0.14, "large": 1, "giant": math.inf}
    return (
        next(name for name, limit in limits.items() if size < limit)
        if size
        else "unknown"
    )


def reference_sigma_clip(data_dir):
    classes = {}
    for row in by_hand.read_current_approaches(data_dir):
        if speed := row["relative_velocity"]:
            class_name = size_class(row["estimated_diameter_max"])
            classes.setdefault(class_name, {})[
                row["name"], row["date"], class_name, speed
            ] = math.log10(speed)
    for remaining in classes.values():
        for iteration in count(1):
            mean, stddev = statistics.mean(remaining.values()), statistics.pstdev(
                remaining.values()
            )
            outliers = [
                key for key, x in remaining.items() if abs(x - mean) > 3 * stddev
            ]
            if not outliers:
                break
            for key in outliers:
                del remaining[key]
                yield *key, iteration


def test_sigma_clipping_matches_reference(spark, any_dir):
    assert_same_rows(
        clipped_velocity_outliers(spark, any_dir), reference_sigma_clip(any_dir)
    )


def test_sigma_clipping_iterates_until_masked_outliers_are_removed(spark, data):
    speeds = [10.0] * 20 + [10 ** (1 + 30 / 4**step) for step in range(7)]
    rows = [stored_row(str(n), speed=speed) for n, speed in enumerate(speeds)]
    # With nine equal values, the tenth is exactly three standard deviations from the mean, so it is not clipped.
    boundary_rows = [
        stored_row(f"small {n}", size=0.01, speed=7.0 if n else 3.0) for n in range(10)
    ]
    outliers = clipped_velocity_outliers(
        spark, data(stored_approaches=rows + boundary_rows)
    )
    assert_same_rows(
        outliers.select("name", "removed_in_round"),
        [(str(19 + step), step) for step in range(1, 8)],
    )


def test_samples_up_to_twenty_approaches_per_stratum(spark, any_dir):
    stratum_by_key = {
        (row["name"], row["date"]): (
            by_hand.parse_iso_date(row["date"]).replace(day=1),
            row[HAZARD_FLAG] is True,
        )
        for row in by_hand.read_current_approaches(any_dir)
    }
    sample = stratified_review_sample(spark, any_dir)
    expected = [
        (*stratum, draw_no, size, size / min(size, 20))
        for stratum, size in Counter(stratum_by_key.values()).items()
        for draw_no in range(1, min(size, 20) + 1)
    ]
    assert_same_rows(sample.drop("name", "date"), expected)
    sampled = {
        (row.name, row.date): (row.month_start, row.hazardous)
        for row in sample.collect()
    }
    assert len(sampled) == len(expected) and sampled.items() <= stratum_by_key.items()


def test_sample_depends_on_seed_but_not_on_row_order(spark, sample_dir, data):
    sample = to_tuples(stratified_review_sample(spark, sample_dir))
    reversed_dir = data(
        stored_approaches=read_rows(sample_dir, "stored_approaches")[::-1]
    )
    assert_same_rows(stratified_review_sample(spark, reversed_dir), sample)
    assert set(to_tuples(stratified_review_sample(spark, sample_dir, seed=1))) != set(
        sample
    )


def test_sampling_is_uniform_within_strata(spark, data):
    rows = [
        stored_row(f"{n:03d}", f"{year}-01-01")
        for n in range(100)
        for year in range(1900, 2000)
    ]
    counts = Counter(
        row.name[1]
        for row in stratified_review_sample(
            spark, data(stored_approaches=rows)
        ).collect()
    )
    assert len(counts) == 10 and all(
        150 < frequency < 250 for frequency in counts.values()
    )


def test_analogues_match_exact_five_nearest_neighbours(spark, any_dir):
    rows, points = by_hand.points(any_dir)
    names = np.array([row["name"] for row in rows], dtype=object)
    expected = {}
    for row, point in zip(rows, points):
        if row[HAZARD_FLAG]:
            distances = np.sort(
                np.linalg.norm(points[names != row["name"]] - point, axis=1)
            )
            expected |= {
                (row["name"], row["date"], rank): distances[rank - 1]
                for rank in range(1, 6)
            }
    analogues = approx_nearest_analogues(spark, any_dir).collect()
    assert {
        (row.name, row.date, row.place): row.distance for row in analogues
    } == pytest.approx(expected, abs=1e-9)
