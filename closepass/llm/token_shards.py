"""Distributed lookup and aggregation of per-token vectors for a vocabulary too large to broadcast.

The vocabulary is hash-partitioned into *shards*, and each token has an index within its shard. A *block* of texts lists
its distinct tokens in shard order. A *route* holds the indices of the tokens that one block needs from one shard.
Tokens are compared only to build the routes. After that, a pass over the corpus shuffles one vector per block and
token, regardless of the token's frequency in the block, as in blocked matrix factorization. Texts, routes and the
shards' own vectors are not shuffled, provided they were saved with ``Lanes``.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc, lit

from closepass.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    find_runs,
    stable_argsort,
)
from closepass.llm.lanes import Lanes

NUMBER = np.dtype("<i4")
COUNT = np.dtype("<i8")
VALUE = np.dtype("<f4")

_UNKNOWN = -1


def group_tokens_by_shard(
    tokens: pa.Array, num_shards: int
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return each token's index in the block's vocabulary, and that vocabulary as ``(shard, size, tokens)`` rows."""
    encoded = tokens.dictionary_encode()
    shard_ids = (
        np.fromiter(
            map(crc32, encoded.dictionary.to_numpy(zero_copy_only=False)), np.int64
        )
        % num_shards
    )
    order = stable_argsort(shard_ids)
    positions = np.empty(len(order), NUMBER)
    positions[order] = np.arange(len(order))
    starts, sizes = find_runs(shard_ids[order])
    token_lists = pa.ListArray.from_arrays(
        sizes_to_offsets(sizes).astype(np.int32), encoded.dictionary.take(order)
    )
    block_vocab = pa.record_batch(
        {"shard": shard_ids[order[starts]], "size": sizes, "tokens": token_lists}
    )
    return positions[encoded.indices.to_numpy()], block_vocab


def lookup_tokens(
    block_vocab: DataFrame, counts: DataFrame, num_shards: int, lanes: Lanes
) -> DataFrame:
    """Replace ``tokens`` with their in-shard indices (``numbers``) and ``counts``. Unknown tokens have count 0."""

    def build_routes(
        vocab: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        vocab = vocab.select(["token", "count"]).combine_chunks().sort_by("token")
        token_counts = np.append(vocab["count"].to_numpy(), 0).astype(COUNT)
        for batch in batches:
            indices = (
                pc.index_in(batch["tokens"].flatten(), vocab["token"])
                .fill_null(_UNKNOWN)
                .to_numpy()
            )
            offsets = sizes_to_offsets(batch["size"].to_numpy())
            routes = batch.select(["block", "shard", "size"])
            routes = routes.append_column(
                "numbers", to_binary_array(indices.astype(NUMBER), offsets)
            )
            yield routes.append_column(
                "counts", to_binary_array(token_counts[indices], offsets)
            )

    # Use empty lists rather than nulls: converting a run of null lists to Arrow takes quadratic time.
    sharded = counts.withColumns(
        {
            "shard": F.crc32("token") % num_shards,
            "tokens": array().cast("array<binary>"),
        }
    )
    schema = "block long, shard long, size long, numbers binary, counts binary"
    return streaming_cogroup(sharded, block_vocab, "shard", build_routes, schema, lanes)


def fetch(
    routes: DataFrame, shard_vectors: DataFrame, default: np.ndarray, lanes: Lanes
) -> DataFrame:
    """Replace each route's ``numbers`` with the matching ``vectors`` from its shard, falling back to ``default``."""
    passthrough_schema = routes.drop("numbers", lanes.column("shard")).schema
    passthrough_columns = list(passthrough_schema.names)

    def gather_vectors(
        shard: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        known_vectors = unpack_column(shard["vectors"], VALUE).reshape(-1, len(default))
        vectors = np.vstack([known_vectors, default.astype(VALUE)])
        for batch in batches:
            gathered = vectors.take(
                np.minimum(unpack_column(batch["numbers"], NUMBER), len(known_vectors)),
                axis=0,
            )
            offsets = sizes_to_offsets(batch["size"].to_numpy()) * len(default)
            yield batch.select(passthrough_columns).append_column(
                "vectors", to_binary_array(gathered.ravel(), offsets)
            )

    return streaming_cogroup(
        shard_vectors,
        routes,
        "shard",
        gather_vectors,
        f"{passthrough_schema.toDDL()}, vectors binary",
        lanes,
    )


def add_up(
    routes: DataFrame,
    partials: DataFrame,
    dim: int,
    finalize: Callable[[np.ndarray], np.ndarray],
    lanes: Lanes,
) -> DataFrame:
    """Sum the per-block partial vectors by token, then apply ``finalize`` to get the ``vectors`` of each ``shard``."""

    def sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, group in groupby(rows, lambda row: row["shard"]):
            # The last row absorbs the contributions of unknown tokens.
            sums = np.zeros((1, dim))
            for row in group:
                if row["is_route"]:
                    indices = np.frombuffer(row["numbers"], NUMBER)
                    continue
                if (missing_rows := indices.max() + 2 - len(sums)) > 0:
                    sums = np.vstack([sums[:-1], np.zeros((missing_rows + 1, dim))])
                sums[indices] = sums.take(indices, axis=0) + np.frombuffer(
                    row["vectors"], VALUE
                ).reshape(-1, dim)
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "vectors": [finalize(sums[:-1]).astype(VALUE).tobytes()],
                }
            )

    sides = _tag_sides(
        routes.drop("size", "counts"),
        partials.select("block", "shard", "vectors"),
        "is_route",
    )
    return lanes.together(*sides, "shard", "block", desc("is_route")).applyInArrow(
        sum_vectors, "shard long, vectors binary"
    )


def streaming_cogroup(
    buffered: DataFrame,
    streamed: DataFrame,
    key: str,
    func: Callable,
    output_schema: str,
    lanes: Lanes,
) -> DataFrame:
    """Cogroup two DataFrames, buffering only one side in memory.

    For each key in ``streamed``, ``func`` receives a table of ``buffered`` rows and an iterator of streamed batches.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids = 2 * batch[key].to_numpy() + batch["is_held"].to_numpy(
                zero_copy_only=False
            )
            yield from map(batch.slice, *find_runs(group_ids))

    def get_group_key(batch: pa.RecordBatch) -> tuple:
        return batch[key][0].as_py(), batch["is_held"][0].as_py(), batch.schema

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = {}
        for (key_value, is_buffered, schema), group in groupby(
            split_batches(batches), get_group_key
        ):
            if is_buffered:
                buffer = {key_value: list(group)}
            else:
                yield from func(
                    pa.Table.from_batches(buffer.pop(key_value, []), schema), group
                )

    return lanes.together(
        *_tag_sides(buffered, streamed, "is_held"), key, desc("is_held")
    ).applyInArrow(apply, output_schema)


def unpack_column(column: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Return the concatenated values of a binary column as a flat array of ``dtype``."""
    return flatten_bytes(
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )[0].view(dtype)


def _tag_sides(
    left: DataFrame, right: DataFrame, flag_column: str
) -> tuple[DataFrame, DataFrame]:
    return left.withColumn(flag_column, lit(True)), right.withColumn(
        flag_column, lit(False)
    )
