"""Near-duplicate detection with SimHash (Charikar, STOC 2002), using exact tiled comparison of fingerprints.

Fingerprints are deduplicated first. A *tile* holds a bounded number of fingerprints with the same popcount, and two
tiles are compared all-pairs, using XOR and bit count to get Hamming distances. Tiles whose popcounts differ by more
than the radius cannot contain a match and are never paired.

Popcount pruning alone still leaves a third of all pairs, so tiles are built within *buckets*. Fingerprints within the
radius agree on at least one of any ``radius + 1`` disjoint bit fields (bands), and the bands are just wide enough to
leave a few thousand fingerprints per bucket. No match is missed, and the work scales linearly with the corpus rather
than quadratically.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
)
from xxhash import xxh64_intdigest

from closepass.llm.corpus import deduplicate_by_doc_id, save_step, select_texts
from closepass.operators.components import connected_components
from closepass.operators.joins import salted_join

_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_BUCKET_KEYS = ["field", "value"]


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    tile_rows: int = 1024,
    cell_rows: int = 16_384,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits as a long) and ``component_id`` for every row.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the smallest ``doc_id`` in
    the connected component. Text with no words has fingerprint 0 and is matched like any other. A row with a null id
    can connect other rows but never supplies the component id. ``tile_rows`` and ``cell_rows`` set the target tile
    and bucket sizes; they affect performance, not the result.
    """
    fingerprints = save_step(compute_fingerprints(docs, shingle_words))
    distinct = save_step(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    tile_pairs = candidate_tile_pairs(
        distinct.select("fingerprint"), radius, tile_rows, cell_rows
    )
    components = connected_components(
        tile_pairs.mapInArrow(partial(_compare_tiles, radius), "a long, b long")
    )

    members = save_step(
        components.withColumnRenamed("node", "fingerprint").join(
            distinct, "fingerprint"
        )
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("least_id")
    )
    member_labels = salted_join(members.drop("first_id"), component_ids, ["component"])
    labels = distinct.join(member_labels, "fingerprint", "left").select(
        "fingerprint", coalesce("least_id", "first_id").alias("component_id")
    )
    return salted_join(fingerprints, labels, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep one row per component, the one with the smallest id, with all columns. Rows with a null id are dropped."""
    canonical_ids = (
        simhash_groups(docs, shingle_words, radius)
        .where("doc_id = component_id")
        .select("doc_id")
    )
    return deduplicate_by_doc_id(docs.join(canonical_ids, "doc_id", "left_semi"))


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, whose bits are those set in over half of the text's shingle hashes.

    Only ASCII letters are lowercased, repeated shingles count each time, and text with fewer than ``shingle_words``
    words forms a single shingle.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                _fingerprint(text.as_py(), shingle_words)
                for text in batch["text"].cast(pa.large_binary())
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": pa.array(fingerprints, pa.int64()),
                }
            )

    return select_texts(docs).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def candidate_tile_pairs(
    fingerprints: DataFrame, radius: int, tile_rows: int, cell_rows: int
) -> DataFrame:
    """Return the tile pairs (``one``, ``other``) that may contain a match among the given distinct fingerprints.

    A skewed bucket is split into many tiles per popcount, so its pairs are distributed across tasks.
    """
    width = min((fingerprints.count() // cell_rows).bit_length(), 63 // (radius + 1))
    bands = [
        shiftright("fingerprint", n * width).bitwiseAND(2**width - 1)
        for n in range(radius + 1 if width else 1)
    ]
    bucketed = fingerprints.select(
        "fingerprint",
        bit_count("fingerprint").alias("ones"),
        posexplode(array(*bands)).alias(*_BUCKET_KEYS),
    )
    tile_counts = save_step(
        bucketed.groupBy(*_BUCKET_KEYS, "ones").agg(
            ceil(count("*") / tile_rows).alias("tiles")
        )
    )
    tiles = save_step(
        salted_join(bucketed, tile_counts, [*_BUCKET_KEYS, "ones"])
        .groupBy(
            *_BUCKET_KEYS,
            "ones",
            pmod(F.hash("fingerprint"), col("tiles")).alias("tile"),
        )
        .agg(collect_list("fingerprint").alias("other"))
    )
    within_radius = explode(sequence("ones", col("ones") + radius)).alias("ones")
    candidates = (
        tiles.select(
            *_BUCKET_KEYS,
            struct("ones", "tile").alias("own"),
            col("other").alias("one"),
            within_radius,
        )
        .join(tile_counts, [*_BUCKET_KEYS, "ones"])
        .withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
        .where(col("own") <= struct("ones", "tile"))
    )
    return candidates.join(tiles, [*_BUCKET_KEYS, "ones", "tile"]).select(
        "one", "other"
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in batched(map(b" ".join, zip(*shifted)), _SHINGLES_PER_BATCH):
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(shingles)
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(shingles)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for left, right in zip(batch["one"], batch["other"]):
            edges.append(
                _spanning_edges(left.values.to_numpy(), right.values.to_numpy(), radius)
            )
        yield pa.record_batch(list(np.concatenate(edges, axis=1)), ["a", "b"])


def _spanning_edges(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Return edges with the same connectivity as the matching pairs of two tiles, at most one per fingerprint."""
    distances = np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64))
    rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
    nodes, endpoints = np.unique(
        np.stack([left[rows], right[columns]]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, endpoints.ravel(), roots[endpoints[::-1]].ravel())
        roots = roots[roots]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
