"""An M-tree (Ciaccia, Patella and Zezula, VLDB 1997) for exact maximum inner product search over integer vectors.

Vectors are augmented with one extra coordinate so that they all have the same norm. Queries have 0 in that
coordinate, so the nearest neighbour has the largest inner product, and the search can prune using the triangle
inequality for Euclidean distance.

The tree is stored as a table of entries grouped into pages. A leaf entry is a vector. A routing entry also has a
child page and a covering radius for its subtree. Every entry stores its distance to its parent routing entry.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from closepass.llm.arrays import expand_counts

ENTRY_SCHEMA = "page int, slot int, vec_id long, vector array<long>, child int, radius double, parent_distance double"

_LEAF = -1
_NO_SCORE = np.iinfo(np.int64).min

# Pruning bounds are relaxed by this fraction of the vector norms, far more than any rounding error in a distance.
_TOLERANCE = 1e-6


def as_matrix(vectors: pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    """Return a matrix with one vector per row, zero-padding shorter vectors."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), np.int64)
    matrix[expand_counts(lengths)] = vectors.flatten().to_numpy()
    return matrix


def build_pages(table: pa.Table, page_capacity: int) -> pa.Table:
    """Bulk-load a tree from ``vec_id`` and ``vector``, splitting oversized pages by nearest sampled pivot."""
    table = table.sort_by("vec_id")
    points = _augment_to_sphere(as_matrix(table["vector"]))
    rng = np.random.default_rng(0)
    # Each page holds its members and their distances to the parent routing entry. Page 0 is the root.
    pages = [(np.arange(len(points)), np.zeros(len(points)))]
    entries = []
    for page, (members, parent_distances) in enumerate(pages):
        if len(members) <= page_capacity:
            entries += [
                (page, slot, row, _LEAF, 0.0, parent_distances[slot])
                for slot, row in enumerate(members)
            ]
            continue
        for slot, (pivot, group) in enumerate(
            _partition_points(points[members], page_capacity, rng)
        ):
            distances = np.linalg.norm(
                points[members[group]] - points[members[pivot]], axis=1
            )
            entries.append(
                (
                    page,
                    slot,
                    members[pivot],
                    len(pages),
                    distances.max(),
                    parent_distances[pivot],
                )
            )
            pages.append((members[group], distances))

    page, slot, row, child, radius, parent_distance = map(np.array, zip(*entries))
    position_cols = {"page": page.astype(np.int32), "slot": slot.astype(np.int32)}
    vector_cols = {name: table[name].take(row) for name in ("vec_id", "vector")}
    routing_cols = {
        "child": child.astype(np.int32),
        "radius": radius,
        "parent_distance": parent_distance,
    }
    return pa.table(position_cols | vector_cols | routing_cols)


@dataclass
class SearchResults:
    """The ranked top-k ids and scores for each query, and the total number of scores computed."""

    ids: np.ndarray
    scores: np.ndarray
    computed: int = 0

    @property
    def is_found(self) -> np.ndarray:
        return self.scores > _NO_SCORE

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates into the top k, ordered by descending score with ties broken by the smaller id."""
        qualifies = scores >= self.scores[query_idx, -1]
        updated_queries = np.unique(query_idx[qualifies])
        k = self.ids.shape[1]
        query_idx = np.concatenate(
            [query_idx[qualifies], np.repeat(updated_queries, k)]
        )
        ids = np.concatenate([ids[qualifies], self.ids[updated_queries].ravel()])
        scores = np.concatenate(
            [scores[qualifies], self.scores[updated_queries].ravel()]
        )
        order = np.lexsort((ids, ~scores, query_idx))
        top_k = order[
            query_idx[order].searchsorted(updated_queries)[:, None] + np.arange(k)
        ]
        self.ids[updated_queries], self.scores[updated_queries] = (
            ids[top_k],
            scores[top_k],
        )


class MTree:
    def __init__(self, entries: pa.Table):
        self.vectors = as_matrix(entries["vector"])
        page, slot, self.ids, self.children, self.radii, self.parent_distances = (
            entries[name].to_numpy()
            for name in ("page", "slot", "vec_id", "child", "radius", "parent_distance")
        )
        self.pages = np.full((page.max() + 1, slot.max() + 1), -1)
        self.pages[page, slot] = np.arange(len(page))
        self.squared_length = _squared_norms(self.vectors).max()

    def search(
        self, queries: np.ndarray, k: int, excluded_ids: np.ndarray | None = None
    ) -> SearchResults:
        """Run a best-first top-k search for each query, skipping that query's id in ``excluded_ids``.

        Queries run in lockstep: each visits its most promising page until no page can improve on its k-th result.
        """
        n_queries = len(queries)
        results = SearchResults(
            np.zeros((n_queries, k), np.int64), np.full((n_queries, k), _NO_SCORE)
        )
        sq_norm_sums = _squared_norms(queries) + self.squared_length

        def to_distance(query_idx, scores):
            return np.sqrt(np.maximum(sq_norm_sums[query_idx] - 2.0 * scores, 0))

        # Per-query priority queue: each pending page's distance lower bound, and the distance to its routing entry.
        queue = np.full((n_queries, len(self.pages)), np.inf)
        pivot_dist = np.zeros((n_queries, len(self.pages)))
        queue[:, 0], active = 0, np.arange(n_queries)
        while len(active):
            pages = queue[active].argmin(axis=1)
            search_radius = to_distance(
                active, results.scores[active, -1]
            ) + _TOLERANCE * np.sqrt(sq_norm_sums[active])
            in_range = queue[active, pages] <= search_radius
            active = active[in_range]
            pages = pages[in_range]
            search_radius = search_radius[in_range]
            queue[active, pages] = np.inf

            # Prune entries and their subtrees using only the stored distances, without computing their scores.
            page_entries = self.pages[pages]
            min_dist = (
                np.abs(
                    pivot_dist[active, pages, None]
                    - self.parent_distances[page_entries]
                )
                - self.radii[page_entries]
            )
            rows, slots = np.nonzero(
                (page_entries >= 0) & (min_dist <= search_radius[:, None])
            )
            query_idx, entries = active[rows], page_entries[rows, slots]
            scores = np.einsum("ij,ij->i", queries[query_idx], self.vectors[entries])
            results.computed += len(scores)

            is_leaf = self.children[entries] == _LEAF
            pivot_queries = query_idx[~is_leaf]
            pivots = entries[~is_leaf]
            pivot_dist[pivot_queries, self.children[pivots]] = distances = to_distance(
                pivot_queries, scores[~is_leaf]
            )
            queue[pivot_queries, self.children[pivots]] = distances - self.radii[pivots]
            if excluded_ids is not None:
                is_leaf &= self.ids[entries] != excluded_ids[query_idx]
            results.offer(
                query_idx[is_leaf], self.ids[entries[is_leaf]], scores[is_leaf]
            )
        return results


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def _augment_to_sphere(vectors: np.ndarray) -> np.ndarray:
    sq_norms = _squared_norms(vectors)
    return np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])


def _partition_points(
    points: np.ndarray, page_capacity: int, rng: np.random.Generator
) -> list[tuple[int, np.ndarray]]:
    """Return sampled pivots with the points nearest to each, falling back to an even split on heavy skew."""
    fanout = min(page_capacity, -(-2 * len(points) // page_capacity))
    pivots = rng.choice(len(points), fanout, replace=False)
    nearest = (points @ points[pivots].T).argmax(axis=1)
    if np.bincount(nearest).max() > 0.9 * len(points):
        return [
            (group[0], group)
            for group in np.array_split(nearest.argsort(kind="stable"), fanout)
        ]
    return [
        (pivots[pivot_idx], np.flatnonzero(nearest == pivot_idx))
        for pivot_idx in np.unique(nearest)
    ]
