import numpy as np
import pytest

from closepass.operators.neighbours import nearest_neighbours

_RNG = np.random.default_rng(13)

# Each case is a (points, owner IDs) pair.
POINT_CLOUDS = {
    "heavy tails": (_RNG.standard_cauchy((3000, 3)), np.arange(3000)),
    "a pile of equal points": (
        np.vstack([np.ones((1000, 3)), _RNG.normal(1, 1, (2000, 3))]),
        np.arange(3000),
    ),
    "one owner crowds a corner": (
        np.vstack([_RNG.normal(9, 0.01, (900, 3)), _RNG.normal(0, 1, (600, 3))]),
        np.arange(-899, 601).clip(0),
    ),
    "too few others": (_RNG.normal(0, 1, (700, 3)), np.arange(-697, 3).clip(0)),
    "a single point": (np.zeros((1, 3)), np.zeros(1, dtype=int)),
}


@pytest.mark.parametrize("tile_points", [100, 200_000])
@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_returns_exact_nearest_neighbours_excluding_same_owner(
    spark, cloud, tile_points
):
    points, owners = POINT_CLOUDS[cloud]
    rows = [
        (n, int(owners[n]), *point, n % 3 == 0)
        for n, point in enumerate(points.tolist())
    ]
    df = spark.createDataFrame(
        rows, "id long, owner long, x double, y double, z double, asks boolean"
    )
    result = nearest_neighbours(
        df, ["id", "owner"], ["x", "y", "z"], "owner", "asks", 5, tile_points
    )

    neighbours_by_id = {query_id: [] for query_id in range(0, len(points), 3)}
    for row in result.orderBy("place").collect():
        assert (
            row.neighbour_owner != row.owner
            and row.place == len(neighbours_by_id[row.id]) + 1
        )
        assert row.distance == pytest.approx(
            np.linalg.norm(points[row.id] - points[row.neighbour_id])
        )
        neighbours_by_id[row.id].append(row)
    for query_id, neighbours in neighbours_by_id.items():
        expected = np.sort(
            np.linalg.norm(
                points[owners != owners[query_id]] - points[query_id], axis=1
            )
        )[:5]
        assert [row.distance for row in neighbours] == pytest.approx(
            expected.tolist(), abs=1e-9
        )
        assert len({row.neighbour_id for row in neighbours}) == len(neighbours)
