from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from closepass.operators import ordered
from closepass.operators.ordered import OrderedGroups, nearest
from tests.compare import assert_same_rows


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 10)


@pytest.fixture(scope="module")
def rows():
    """Return rows with one hot key and mostly null values, so that some slices contain only nulls."""
    rng = Random(3)
    return [
        (
            rng.choice(["hot", "hot", 'quoted "key"', f"cold {step % 90}"]),
            step,
            rng.choice([step, *[None] * 20]),
        )
        for step in rng.sample(range(-500, 1000), 1200)
    ]


def reference_aggregates(values):
    non_null = [value for value in values if value is not None]
    return (
        (sum(non_null), max(non_null), non_null[-1]) if non_null else (None, None, None)
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "whole table"])
@pytest.mark.parametrize("direction", ["before", "after"])
@pytest.mark.parametrize("slicing", ["none", "sampled", "offsets"])
def test_running_aggregates_match_reference_for_any_slicing(
    spark, rows, keys, direction, slicing
):
    df = spark.createDataFrame(rows, "key string, step bigint, value bigint")
    groups = {
        "none": OrderedGroups(keys, ["step"]),
        "sampled": OrderedGroups.sampled(df, keys, ["step"]),
        "offsets": OrderedGroups.by_offset(keys, ["step"], width=16),
    }[slicing]
    scan = getattr(groups, direction)
    result = scan(
        df, total=(F.sum, "value"), most=(F.max, "value"), neighbour=(nearest, "value")
    )

    values_by_key, expected = {}, []
    for key, step, value in sorted(
        rows, key=lambda row: row[1], reverse=direction == "after"
    ):
        prior_values = values_by_key.setdefault(key if keys else None, [])
        expected.append((key, step, value, *reference_aggregates(prior_values)))
        prior_values.append(value)
    assert_same_rows(result, expected)


def test_skewed_group_is_split_despite_ties_in_first_sort_column(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "0 AS tied", "string(id) AS id"
    )
    groups = OrderedGroups.sampled(df, ["key"], ["tied", "id"])
    sizes = df.groupBy("key", groups.slice).count()
    assert sizes.agg(F.max("count")).first()[0] < 4000
    assert df.where(groups.in_cut_group).select("key").distinct().collect() == [(-1,)]


def test_balanced_groups_are_not_split(spark):
    df = spark.range(30_000).selectExpr("id % 1000 AS key", "id")
    assert OrderedGroups.sampled(df, ["key"], ["id"]).slice is None


def test_runs_span_slices_and_use_null_and_nan_safe_equality(spark):
    values = [None] * 7 + [1.0] * 9 + [float("nan")] * 6 + [1.0, None, None, 2.0]
    df = spark.createDataFrame(list(enumerate(values)), "step bigint, value double")
    numbered = OrderedGroups.by_offset([], ["step"], width=4).number_runs(df, ["value"])
    expected = [
        run_id
        for run_id, (_, run) in enumerate(groupby(map(str, values)), 1)
        for _ in run
    ]
    assert [row.run for row in numbered.orderBy("step").collect()] == expected
