"""Find same-day approaches whose velocities and distances both match within a relative tolerance.

A relative difference is a fixed distance in log space, so both operators bucket the points into a log-scale
grid and compare only nearby cells. Their input has date, name, relative_velocity and miss_distance, with
one row per (date, name) and positive measures.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    explode,
    floor,
    greatest,
    least,
    log,
    sequence,
    struct,
    when,
)

from closepass.functions.measures import relative_difference
from closepass.operators.components import connected_components
from closepass.operators.joins import salted_join
from closepass.sources.scratch import materialize

# Allows for rounding error in logarithms. It only widens the search; matches use the exact differences.
_MARGIN = 1 + 1e-6

# A task joins at most this many probe rows to the points of a skewed cell.
_PROBES_PER_TASK = 1000


def find_close_pairs(points: DataFrame, tolerance: float) -> DataFrame:
    """Return one row per close pair: date, name_a, name_b, velocity_gap and distance_gap.

    The faster approach of a pair finds the slower by probing the roughly three cells within its search radius.
    Cells are about as wide as the tolerance, so the work is proportional to the number of pairs found.
    """
    radius = _log_radius(tolerance)
    width = 2 * radius
    points = materialize(
        points.select("date", "name", "relative_velocity", "miss_distance")
    )
    point = struct("relative_velocity", "name", "miss_distance")
    cell_points = _with_grid_cell(points, width).select(
        "date", "column", "row", point.alias("slower")
    )
    probes = _explode_candidate_cells(points, width, radius).select(
        "date", "column", "row", point.alias("faster")
    )
    return (
        salted_join(
            probes,
            cell_points,
            ["date", "column", "row"],
            rows_per_task=_PROBES_PER_TASK,
        )
        .where("slower < faster")
        .select(
            "date",
            least("slower.name", "faster.name").alias("name_a"),
            greatest("slower.name", "faster.name").alias("name_b"),
            relative_difference(
                "slower.relative_velocity", "faster.relative_velocity"
            ).alias("velocity_gap"),
            relative_difference("slower.miss_distance", "faster.miss_distance").alias(
                "distance_gap"
            ),
        )
        .where(greatest("velocity_gap", "distance_gap") <= tolerance)
    )


def find_close_groups(points: DataFrame, tolerance: float) -> DataFrame:
    """Return the approaches that belong to a close pair, with their connected component as ``group``.

    Pairs are never enumerated. Cells are slightly narrower than the tolerance, so all points in a cell
    share a component, and it is enough to find which cells are connected.
    """
    width = _log_radius(tolerance) / _MARGIN
    points = materialize(
        _with_grid_cell(points, width)
        .withColumn("node", _cell_key())
        .drop("column", "row")
    )
    components = connected_components(_find_cell_edges(points, width, tolerance))
    shared_cells = points.groupBy("node").count().where("count > 1")
    groups = shared_cells.join(components, "node", "full").selectExpr(
        "node", "coalesce(component, node) AS group"
    )
    return salted_join(points, groups, ["node"]).drop("node")


def _find_cell_edges(points: DataFrame, width: float, tolerance: float) -> DataFrame:
    """Return the edges ``(a, b)`` between cells that share a close pair.

    Each cell is swept in descending velocity order. A probe is sorted at the lowest velocity within its
    tolerance, so the cell's points that precede it are those that match it in velocity. Their distances
    span less than the tolerance: if any matches the probe's, then the minimum or the maximum does.

    For the same reason only the extreme distances at each velocity matter. A cell holds a bounded number
    of 32-bit velocities (17,000 at a tolerance of 0.001), which bounds the sweep regardless of skew.
    """
    extremes = (
        points.groupBy("node", "date", "relative_velocity")
        .agg(
            array_distinct(array(F.min("miss_distance"), F.max("miss_distance"))).alias(
                "extremes"
            )
        )
        .withColumn("miss_distance", explode("extremes"))
    )
    velocity = col("relative_velocity")
    distance = col("miss_distance")
    in_cell = col("a") == col("b")
    sweep_velocity = when(in_cell, velocity).otherwise(velocity - velocity * tolerance)
    window = (
        Window.partitionBy("b")
        .orderBy(sweep_velocity.desc(), in_cell.desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    gaps = [
        relative_difference(distance, agg_fn(when(in_cell, distance)).over(window))
        for agg_fn in (F.min, F.max)
    ]
    return (
        _explode_candidate_cells(extremes, width, _log_radius(tolerance))
        .withColumns({"a": col("node"), "b": _cell_key()})
        .select("a", "b", least(*gaps).alias("gap"))
        .where(col("gap") <= tolerance)
    )


def _log_radius(tolerance: float) -> float:
    if not 0 < tolerance < 1:
        raise ValueError(f"The tolerance must lie between 0 and 1, got {tolerance}")
    return -math.log1p(-tolerance)


def _cell_key() -> Column:
    return concat_ws(" ", "date", "column", "row")


def _grid_index(measure: str, width: float, offset: float = 0.0) -> Column:
    return floor((log(measure) + offset * _MARGIN) / width)


def _with_grid_cell(points: DataFrame, width: float) -> DataFrame:
    return points.withColumns(
        {
            "column": _grid_index("relative_velocity", width),
            "row": _grid_index("miss_distance", width),
        }
    )


def _explode_candidate_cells(
    points: DataFrame, width: float, radius: float
) -> DataFrame:
    """Replicate each point to every cell that may hold a match of equal or lower velocity, including its own."""
    columns = sequence(
        _grid_index("relative_velocity", width, -radius),
        _grid_index("relative_velocity", width),
    )
    rows = sequence(
        _grid_index("miss_distance", width, -radius),
        _grid_index("miss_distance", width, radius),
    )
    return points.withColumn("column", explode(columns)).withColumn(
        "row", explode(rows)
    )
