from itertools import pairwise
from random import Random

import pytest

from closepass.operators import components
from closepass.operators.components import connected_components
from closepass.session import using_settings
from tests.by_hand import connected_sets, group_by_label

_RNG = Random(5)

GRAPHS = {
    "a long chain in order": list(pairwise(range(1500))),
    "a hub with a tail": [(0, leaf) for leaf in range(1, 500)]
    + list(pairwise(range(499, 520))),
    "many pieces": [(_RNG.randrange(900), _RNG.randrange(900)) for _ in range(450)],
    "repeats and loops": [(1, 2), (2, 1), (1, 2), (3, 3), (4, 5), (5, 5)],
    "no edges": [],
}


@pytest.mark.parametrize("graph", GRAPHS)
def test_components_equal_merged_sets(spark, graph):
    rows = connected_components(
        spark.createDataFrame(GRAPHS[graph], "a bigint, b bigint")
    ).collect()
    assert group_by_label(rows) == connected_sets(GRAPHS[graph])
    assert len(rows) == len({row.node for row in rows})


@pytest.mark.parametrize(
    "graph", ["a long chain in order", "a hub with a tail", "many pieces"]
)
def test_components_equal_merged_sets_with_small_batches(spark, graph, monkeypatch):
    monkeypatch.setattr(components, "LARGE_GRAPH_EDGES", 300)
    monkeypatch.setattr(components, "BATCHES_AT_ONCE", 1)
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        test_components_equal_merged_sets(spark, graph)
