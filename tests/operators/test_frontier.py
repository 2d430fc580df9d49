from random import Random

import pytest

from closepass.operators.frontier import pareto_frontier
from tests.compare import assert_same_rows

_RNG = Random(11)

POINTS = {
    "independent": [
        (_RNG.uniform(1, 9), _RNG.uniform(1, 9), _RNG.uniform(1, 9)) for _ in range(800)
    ],
    "full of ties": [
        tuple(float(_RNG.randint(1, 5)) for _ in range(3)) for _ in range(400)
    ],
    "nearly all unbeaten": [(1.0 + step, 400.0 - step, 5.0) for step in range(300)]
    + [(1.0, 1.0, 5.0)] * 2,
}


def dominates(row, other):
    same_group = row[1] == other[1]
    no_worse = row[2] >= other[2] and row[3] >= other[3] and row[4] <= other[4]
    return same_group and no_worse and row[2:] != other[2:]


@pytest.mark.parametrize("block_rows", [25, 20_000])
@pytest.mark.parametrize("points", POINTS)
def test_pareto_frontier_matches_brute_force(spark, points, block_rows):
    rows = [
        (point_id, point_id % 2, *point)
        for point_id, point in enumerate(POINTS[points])
    ]
    df = spark.createDataFrame(
        rows, "id int, year int, size double, speed double, distance double"
    )
    frontier = pareto_frontier(df, "year", ["size", "speed"], ["distance"], block_rows)
    assert_same_rows(
        frontier,
        [row for row in rows if not any(dominates(other, row) for other in rows)],
    )
