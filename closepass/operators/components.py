"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into its neighbour with the minimum hash. The hash is reseeded each time, so
even a long chain shrinks by a constant factor: the number of iterations is logarithmic, and each is cheaper than
the last. Before an iteration, each task also compresses the paths among its local edges, which saves most iterations.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, when, xxhash64

from closepass.operators.joins import salted_join
from closepass.operators.shipping import register_pickle_by_value
from closepass.sources.scratch import materialize

register_pickle_by_value(__name__)

# Below this edge count, no node has a high enough degree to overload a task.
LARGE_GRAPH_EDGES = 100_000

# Number of Arrow batches (10,000 edges each by default) that a task processes at a time.
BATCHES_AT_ONCE = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node that the edges ``(a, b)`` connect to another node.

    Node ids are numbers or strings. Each component is labelled with the id of an arbitrary one of its nodes.
    """
    edges = materialize(_deduplicate_edges(edges))
    contractions = []
    while num_edges := edges.count():
        seed = len(contractions)
        is_large = num_edges > LARGE_GRAPH_EDGES
        join = salted_join if is_large else DataFrame.join
        # Nodes with similar ids tend to be neighbours, so range partitioning keeps most chains within one task.
        stars = materialize(
            _build_local_stars(
                edges.repartitionByRange("a", "b") if is_large else edges, seed
            )
        )
        leaders = _min_rank_neighbours(stars, seed)
        contractions.append((leaders, join))
        a_relabelled = join(
            stars.selectExpr("a AS node", "b"), leaders, ["node"]
        ).selectExpr("leader AS a", "b AS node")
        edges = materialize(
            _deduplicate_edges(
                join(a_relabelled, leaders, ["node"]).selectExpr("a", "leader AS b")
            )
        )

    components = edges.selectExpr("a AS node", "b AS component").limit(0)
    for leaders, join in reversed(contractions):
        labelled = join(
            leaders, components.withColumnRenamed("node", "leader"), ["leader"], "left"
        )
        components = labelled.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _rank(node_column: str, seed: int) -> Column:
    return xxhash64(lit(seed), node_column)


def _min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``leader``: the minimum-rank node among itself and its neighbours."""
    min_rank_node = when(_rank("a", seed) <= _rank("b", seed), col("a")).otherwise(
        col("b")
    )
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), min_rank_node.alias("leader")
        )
        .groupBy("node")
        .agg(F.min(struct(_rank("leader", seed), "leader"))["leader"].alias("leader"))
    )


def _build_local_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Rewire each task-local component into a star around its minimum-rank node, preserving connectivity."""
    ranked = edges.withColumns({"rank_a": _rank("a", seed), "rank_b": _rank("b", seed)})
    return ranked.mapInPandas(_rewire_edges, edges.schema)


def _rewire_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    while chunk := list(islice(batches, BATCHES_AT_ONCE)):
        edges = pd.concat(chunk)
        endpoints = np.concatenate([edges.a, edges.b])
        ranks = np.concatenate([edges.rank_a, edges.rank_b])
        nodes = pd.Index(endpoints[ranks.argsort()]).unique()
        roots = _min_component_labels(
            nodes.get_indexer(edges.a), nodes.get_indexer(edges.b), len(nodes)
        )
        yield pd.DataFrame({"a": nodes, "b": nodes[roots]})[
            roots != np.arange(len(nodes))
        ]


def _min_component_labels(
    source: np.ndarray, other: np.ndarray, size: int
) -> np.ndarray:
    """Label each node in ``range(size)`` with the minimum node in its component, given edges ``(source, other)``."""
    roots = np.arange(size)
    while (roots[source] != roots[other]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[source], roots[other]),
            np.minimum(roots[source], roots[other]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
