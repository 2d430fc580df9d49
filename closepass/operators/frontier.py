"""Per-group Pareto frontier (skyline): the rows that are not dominated by any other row."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from closepass.operators.joins import salted_join
from closepass.operators.shipping import register_pickle_by_value
from closepass.sources.scratch import materialize

register_pickle_by_value(__name__)


def pareto_frontier(
    df: DataFrame,
    group_column: str,
    maximize: Sequence[str],
    minimize: Sequence[str],
    block_rows: int = 20_000,
) -> DataFrame:
    """Return the non-dominated rows of each group for the given measures, which must be positive.

    A row dominates another if it is at least as good in all measures and strictly better in one. A row dominated
    within any subset is dominated globally, so each task first prunes its own rows, then the remaining candidates
    are pruned in blocks for as long as each pass halves the largest group. If a frontier is itself larger than a
    block, the blocks are then compared pairwise. No task ever holds more than two blocks.
    """
    measures = [*maximize, *minimize]
    signs = np.array([1.0] * len(maximize) + [-1.0] * len(minimize))
    point_columns = [group_column, *measures]

    def prune_dominated(block):
        keep = np.zeros(len(block), dtype=bool)
        scores = block[measures].to_numpy() * signs
        for group_indices in block.groupby(group_column).indices.values():
            keep[group_indices[_non_dominated_indexes(scores[group_indices])]] = True
        return block[keep]

    def prune_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(prune_dominated, batches)

    def prune_blocks(blocked, *block_columns):
        return (
            blocked.groupBy(group_column, *block_columns)
            .applyInPandas(prune_dominated, blocked.schema)
            .select(*point_columns)
        )

    def with_block(points, num_blocks):
        return points.withColumn(
            "block", pmod(xxhash64(lit(num_blocks), *measures), lit(num_blocks))
        )

    candidates = materialize(df.mapInPandas(prune_batches, df.schema))
    points = candidates.select(*point_columns).distinct()
    size = _max_group_size(candidates, group_column)
    previous_size = math.inf
    while block_rows < size <= previous_size / 2:
        points = materialize(
            prune_blocks(with_block(points, math.ceil(size / block_rows)), "block")
        )
        size, previous_size = _max_group_size(points, group_column), size

    num_blocks = max(1, math.ceil(size / block_rows))
    block_pairs = (
        with_block(points, num_blocks)
        .withColumn("rival", explode(sequence(lit(0), lit(num_blocks - 1))))
        .select(
            *point_columns,
            least("block", "rival").alias("low"),
            greatest("block", "rival").alias("high"),
        )
    )
    non_dominated_counts = (
        prune_blocks(block_pairs, "low", "high").groupBy(*point_columns).count()
    )
    frontier = non_dominated_counts.where(col("count") == num_blocks).select(
        *point_columns
    )
    return salted_join(candidates, frontier, point_columns, "left_semi").select(
        *df.columns
    )


def _max_group_size(df: DataFrame, group_column: str) -> int:
    return df.groupBy(group_column).count().agg(F.max("count")).first()[0] or 0


def _non_dominated_indexes(scores: np.ndarray) -> np.ndarray:
    """Return the indices of the non-dominated rows, where higher is better in every column."""
    points, inverse = np.unique(scores, axis=0, return_inverse=True)
    # Order does not affect the result; points with the best combined score go first because they prune the most.
    candidates = np.argsort(-(np.sign(points) * np.log(np.abs(points))).sum(axis=1))
    pivot = 0
    while pivot < len(candidates):
        keep = (points[candidates] > points[candidates[pivot]]).any(axis=1)
        keep[pivot] = True
        candidates = candidates[keep]
        pivot = np.count_nonzero(keep[: pivot + 1])
    return np.flatnonzero(np.isin(inverse.ravel(), candidates))
