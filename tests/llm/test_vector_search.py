import math

import numpy as np
import pyarrow as pa
import pytest

from closepass.llm.m_tree import MTree, build_pages
from closepass.llm.queries import top_inner_products
from closepass.llm.vector_search import build_index, quantize, search
from tests.compare import assert_same_rows
from tests.llm.corpora import read_sample_table


def brute_force(vectors, query_ids, k):
    for query in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query], vector)), n)
            for n, vector in vectors.items()
            if n != query
        ]
        yield from (
            (query, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scores)[:k], start=1)
        )


def create_embeddings_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "extra") for row in rows],
        "vec_id long, embedding array<float>, vector string",
    )


def test_top_inner_products_match_brute_force(spark, sample_dir):
    rows = read_sample_table(sample_dir, "embeddings").to_pylist()
    vectors = {
        row["vec_id"]: [math.floor(1024 * x) for x in row["embedding"]] for row in rows
    }
    expected = brute_force(vectors, [n for n in vectors if n % 100 == 0], 10)
    assert_same_rows(top_inner_products(spark, sample_dir), expected)


def test_search_across_deep_trees_handles_ties_and_duplicate_vectors(spark):
    matrix = np.random.default_rng(1).integers(-4, 5, (900, 3))
    matrix[::3] = [4, 4, 4]
    matrix[7] = 0
    vectors = spark.createDataFrame(
        pa.table({"vec_id": np.arange(900), "vector": matrix.tolist()})
    )
    result = search(
        build_index(vectors, shard_rows=200, page_entries=4),
        vectors.where("vec_id % 7 = 0"),
        5,
        block_rows=50,
    )
    assert_same_rows(
        result, brute_force(dict(enumerate(matrix.tolist())), range(0, 900, 7), 5)
    )


@pytest.mark.parametrize("width", [2, 16])
def test_bounds_prune_most_candidates_for_clustered_vectors(width):
    rng = np.random.default_rng(2)
    matrix = (
        rng.normal(0, 1000, (40, width)).repeat(100, axis=0)
        + rng.normal(0, 30, (4000, width))
    ).astype(int)
    tree = MTree(
        build_pages(
            pa.table({"vec_id": np.arange(4000), "vector": matrix.tolist()}), 16
        )
    )
    queries = matrix[::80]
    results = tree.search(queries, 10)
    assert (
        results.ids == np.argsort(-queries @ matrix.T, axis=1, kind="stable")[:, :10]
    ).all()
    assert results.computed < 0.25 * len(queries) * len(matrix)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = [
        (1, [1.0, -0.0001]),
        (1, [1.0, -0.0001]),
        (2, [0.5]),
        (3, []),
        (4, [0.0, 1.0, 7.0]),
    ]
    invalid = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (9, [1e30]),
        (None, [1.0]),
    ]
    vectors = quantize(create_embeddings_df(spark, valid + invalid))
    expected = {1: [1024, -1], 2: [512], 3: [], 4: [0, 1024, 7168]}
    assert_same_rows(
        search(build_index(vectors, shard_rows=1), vectors),
        brute_force(expected, expected, 10),
    )


def test_empty_index_returns_no_results(spark):
    index = build_index(quantize(create_embeddings_df(spark, [])))
    assert (
        search(index, quantize(create_embeddings_df(spark, [(1, [1.0])]))).count() == 0
    )
