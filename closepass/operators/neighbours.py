"""A k-nearest-neighbour self-join for low-dimensional points.

A bounded sample partitions the space into tiles with roughly equal point counts. The sample also gives each
query point an upper bound on its search radius, and the point is replicated to every tile within that radius,
typically two or three. Tiles are searched independently and their results merged. No candidate is missed, and
the points are shuffled once.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, xxhash64
from pyspark.sql.types import StructField, StructType

from closepass.operators.selection import top_per_group
from closepass.operators.shipping import register_pickle_by_value
from closepass.session import shuffle_partitions
from closepass.sources.scratch import materialize

register_pickle_by_value(__name__)

_MIN_TILE_POINTS = 2000
_MAX_TILES = 2**15
_SAMPLES_PER_TILE = 128
# The sample is broadcast: about 32 MB at most for three axes.
_MAX_SAMPLES = 2**20

_LEAF_POINTS = 512
_QUERY_BATCH_SIZE = 256

# Coordinates are jittered by up to this much, so that identical points can be split across tiles.
# Neighbours whose distances differ by less count as tied.
_DISTANCE_TOLERANCE = 1e-10


def nearest_neighbours(
    points: DataFrame,
    keys: Sequence[str],
    axes: Sequence[str],
    owner: str,
    asks: str,
    count: int,
    points_per_tile: int = 200_000,
) -> DataFrame:
    """Return the ``count`` nearest points with a different ``owner`` for each point where ``asks`` is true.

    ``keys`` identify a point and include ``owner``. The result has the keys, the rank as ``place``, the
    neighbour's keys as ``neighbour_<key>``, and the Euclidean ``distance``.
    """
    spark = points.sparkSession
    columns = [*keys, *axes]
    jittered = {
        f"blurred_{axis}": col(axis)
        + F.hash(lit(axis), *keys) * (_DISTANCE_TOLERANCE / 2**31)
        for axis in axes
    }
    coord_cols = list(jittered)
    points = materialize(
        points.select(*columns, asks).withColumns(
            {**jittered, "_owner": xxhash64(owner)}
        )
    )

    num_points = points.count()
    tiles_for_parallelism = min(
        2 * shuffle_partitions(spark), num_points // _MIN_TILE_POINTS
    )
    num_tiles = min(
        max(1, math.ceil(num_points / points_per_tile), tiles_for_parallelism),
        _MAX_TILES,
    )
    fraction = min(
        1.0, min(num_tiles * _SAMPLES_PER_TILE, _MAX_SAMPLES) / max(num_points, 1)
    )
    sample = (
        points.sample(fraction, seed=0)
        .select(*coord_cols, "_owner")
        .toArrow()
        .to_pandas()
    )
    broadcast_sample = spark.sparkContext.broadcast(
        (sample[coord_cols].to_numpy(), sample["_owner"].to_numpy())
    )
    samples_per_tile = max(1, len(sample) // num_tiles)

    def assign_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Emit each point for its own tile, without a radius, and each query for every tile within its radius."""
        tree = _KdTree(*broadcast_sample.value, samples_per_tile)
        for batch in batches:
            yield batch.assign(
                tile=tree.leaf_of(batch[coord_cols].to_numpy()), radius=np.nan
            )
            query_pdf = batch[batch[asks]]
            queries = query_pdf[coord_cols].to_numpy()
            unbounded = np.full(len(query_pdf), np.inf)
            radius = tree.search(
                queries, query_pdf["_owner"].to_numpy(), unbounded, count
            )[0].max(axis=1)
            if leaf_matches := list(tree.leaves_in_reach(queries, radius)):
                row_idx = np.concatenate([query_idx for _, query_idx in leaf_matches])
                tile_ids = np.concatenate(
                    [np.full(len(query_idx), leaf) for leaf, query_idx in leaf_matches]
                )
                yield query_pdf.iloc[row_idx].assign(
                    tile=tile_ids, radius=radius[row_idx]
                )

    def search_tile(tile_pdf):
        owners = pd.factorize(tile_pdf[owner])[0]
        coords = tile_pdf[coord_cols].to_numpy()
        radius = tile_pdf["radius"].to_numpy()
        point_idx = np.flatnonzero(np.isnan(radius))
        query_idx = np.flatnonzero(~np.isnan(radius))
        tree = _KdTree(coords[point_idx], owners[point_idx], _LEAF_POINTS)
        distances, neighbour_idx = tree.search(
            coords[query_idx], owners[query_idx], radius[query_idx], count
        )
        row_idx, col_idx = np.nonzero(np.isfinite(distances))
        query_pdf = tile_pdf[columns].iloc[query_idx[row_idx]].reset_index(drop=True)
        neighbour_pdf = (
            tile_pdf[columns]
            .iloc[point_idx[neighbour_idx[row_idx, col_idx]]]
            .reset_index(drop=True)
        )
        return query_pdf.join(neighbour_pdf.add_prefix("neighbour_"))

    fields = [points.schema[column] for column in columns]
    pair_schema = StructType(
        [
            *fields,
            *(
                StructField(f"neighbour_{field.name}", field.dataType)
                for field in fields
            ),
        ]
    )
    neighbour_keys = [f"neighbour_{key}" for key in keys]
    candidates = (
        points.mapInPandas(
            assign_tiles, f"{points.schema.toDDL()}, tile bigint, radius double"
        )
        .repartition(num_tiles, "tile")
        .groupBy("tile")
        .applyInPandas(search_tile, pair_schema)
        .withColumn(
            "distance",
            sqrt(sum((col(axis) - col(f"neighbour_{axis}")) ** 2 for axis in axes)),
        )
    )
    top_k = top_per_group(candidates, keys, ["distance", *neighbour_keys], count)
    return top_k.select(*keys, "place", *neighbour_keys, "distance")


class _KdTree:
    """A k-d tree that partitions all of space by median splits. Node ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(self, points: np.ndarray, owners: np.ndarray, leaf_size: int):
        self.points, self.owners = points, owners
        self.boxes, self.splits, self.members = {}, {}, {}
        root_box = np.array([[-np.inf], [np.inf]]).repeat(points.shape[1], axis=1)
        stack = [(1, np.arange(len(points)), root_box)]
        while stack:
            node, members, box = stack.pop()
            self.boxes[node] = box
            if len(members) <= leaf_size:
                self.members[node] = members
                continue
            axis = np.ptp(points[members], axis=0).argmax()
            mid = len(members) // 2
            members = members[np.argpartition(points[members, axis], mid)]
            lower, upper = box.copy(), box.copy()
            lower[1, axis] = upper[0, axis] = split_value = points[members[mid], axis]
            self.splits[node] = axis, split_value
            stack += [
                (2 * node, members[:mid], lower),
                (2 * node + 1, members[mid:], upper),
            ]

    def leaf_of(self, queries: np.ndarray) -> np.ndarray:
        leaves = np.empty(len(queries), dtype=np.int64)
        for leaf, query_idx in self.leaves_in_reach(queries, np.zeros(len(queries))):
            leaves[query_idx] = leaf
        return leaves

    def leaves_in_reach(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield leaves with the indices of the queries within ``radius`` of them, nearer leaves first.

        The caller may shrink ``radius`` in place during iteration.
        """
        stack = [(1, np.arange(len(queries)))]
        while stack:
            node, query_idx = stack.pop()
            if len(query_idx):
                offsets = queries[query_idx] - np.clip(
                    queries[query_idx], *self.boxes[node]
                )
                query_idx = query_idx[
                    np.sqrt((offsets**2).sum(axis=-1)) <= radius[query_idx]
                ]
            if not len(query_idx):
                continue
            if node in self.members:
                for start in range(0, len(query_idx), _QUERY_BATCH_SIZE):
                    yield node, query_idx[start : start + _QUERY_BATCH_SIZE]
            else:
                axis, split_value = self.splits[node]
                is_below = queries[query_idx, axis] < split_value
                stack += [
                    (2 * node, query_idx[~is_below]),
                    (2 * node + 1, query_idx),
                    (2 * node, query_idx[is_below]),
                ]

    def search(
        self, queries: np.ndarray, owners: np.ndarray, radius: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and indices of each query's nearest points with a different owner.

        Distances are padded with infinity when fewer than ``count`` neighbours are found.
        """
        best_distances = np.full((len(queries), count), np.inf)
        best_idx = np.zeros((len(queries), count), dtype=np.int64)
        radius = radius.copy()
        for leaf, query_idx in self.leaves_in_reach(queries, radius):
            members = self.members[leaf]
            coords_by_axis = zip(queries[query_idx].T, self.points[members].T)
            distances = np.sqrt(
                sum((query[:, None] - point) ** 2 for query, point in coords_by_axis)
            )
            distances[owners[query_idx, None] == self.owners[members]] = np.inf
            candidate_idx = np.hstack(
                [best_idx[query_idx], np.broadcast_to(members, distances.shape)]
            )
            distances = np.hstack([best_distances[query_idx], distances])
            top_k = np.argpartition(distances, count - 1, axis=1)[:, :count]
            best_distances[query_idx] = np.take_along_axis(distances, top_k, axis=1)
            best_idx[query_idx] = np.take_along_axis(candidate_idx, top_k, axis=1)
            radius[query_idx] = np.minimum(
                radius[query_idx], best_distances[query_idx].max(axis=1)
            )
        return best_distances, best_idx
