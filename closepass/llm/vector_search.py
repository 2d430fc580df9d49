"""Exact top-k search by integer inner product over a sharded M-tree index.

Vectors are hash-partitioned by id into shards of bounded size, so tasks stay balanced even if a third of the vectors
are identical. Each shard is one tree. Queries run against every tree in blocks of bounded size, and the per-tree top-k
results are merged.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from closepass.functions.columns import evaluate_once
from closepass.llm.corpus import save_step
from closepass.llm.m_tree import ENTRY_SCHEMA, MTree, as_matrix, build_pages

_QUERIES_PER_BATCH = 256

# Below this squared norm, no inner product can overflow 64 bits.
_MAX_SQUARED_NORM = 2.0**61


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Drops rows with a null id, a null vector, a null or non-finite component, or a norm large enough for scores to
    overflow 64 bits.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate("scaled", lit(0.0), lambda acc, x: acc + x * x)
    return (
        embeddings.select(
            col("vec_id").cast("long"), evaluate_once(scaled).alias("scaled")
        )
        .where(col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))
        .select("vec_id", transform("scaled", lambda x: floor(x)).alias("vector"))
    )


def build_index(
    vectors: DataFrame, shard_rows: int = 8192, page_entries: int = 64
) -> DataFrame:
    """Build one M-tree per ``shard`` over ``vec_id`` and ``vector``, and return the entries as a persistable table.

    Rows are deduplicated by id, keeping the minimum vector.
    """

    def build_shard(key: tuple, rows: pa.Table) -> pa.Table:
        entries = build_pages(rows, page_entries)
        return entries.append_column("shard", pa.repeat(key[0], len(entries)))

    shard = pmod(xxhash64("vec_id"), lit(vectors.count() // shard_rows + 1)).alias(
        "shard"
    )
    deduplicated = (
        vectors.groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("shard", shard)
    )
    return save_step(
        deduplicated.groupBy("shard").applyInArrow(
            build_shard, f"{ENTRY_SCHEMA}, shard long"
        )
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Queries are rows of ``vec_id`` and ``vector``, deduplicated by id. Ties are broken by the smaller id, a query
    with fewer than ``k`` candidates returns all of them, and shorter vectors are zero-padded. With
    ``exclude_self``, the vector that has the query's id is excluded from its results.
    """

    def search_tree(entries: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        tree = MTree(entries) if len(entries) else None
        for start in range(0, len(query_block) if tree else 0, _QUERIES_PER_BATCH):
            batch = query_block.slice(start, _QUERIES_PER_BATCH)
            dim = tree.vectors.shape[1]
            ids = batch["query_id"].to_numpy()
            top_k = tree.search(
                as_matrix(batch["query"], dim)[:, :dim],
                k,
                ids if exclude_self else None,
            )
            results.append(
                np.stack([np.repeat(ids, k), top_k.ids.ravel(), top_k.scores.ravel()])[
                    :, top_k.is_found.ravel()
                ]
            )
        return pa.table(
            list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
        )

    def explode_range(count: int):
        return explode(sequence(lit(0).cast("long"), lit(count - 1)))

    unique_queries = save_step(
        queries.groupBy(col("vec_id").alias("query_id")).agg(
            F.min("vector").alias("query")
        )
    )
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = unique_queries.count() // block_rows + 1
    probes = unique_queries.withColumns(
        {
            "shard": explode_range(num_shards),
            "block": pmod(xxhash64("query_id"), lit(num_blocks)),
        }
    )
    trees = index.withColumn("block", explode_range(num_blocks)).groupBy(
        "shard", "block"
    )
    schema = "query_id long, vec_id long, score long"
    candidates = trees.cogroup(probes.groupBy("shard", "block")).applyInArrow(
        search_tree, schema
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
