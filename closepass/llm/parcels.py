"""Shuffle large numbers of tiny records by a hashed key.

Spark's per-row overhead dominates for records of about a dozen bytes. Each task therefore packs its records for a
bucket into one compressed payload (the ``parcel`` column), and Spark groups the payloads by bucket. The number of
buckets scales with the data.

A key that is *hot* within a task's batch is salted: one of its records goes to the key's own bucket, to flag the
key for records from other tasks, and the rest are spread across all buckets. As a result, no bucket receives more
than ``HOT_KEY_THRESHOLD`` records of a key from one batch.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from closepass.llm.arrays import sizes_to_offsets, find_runs, stable_argsort

PACKED_SCHEMA = "bucket int, parcel binary"
HOT_KEY_THRESHOLD = 16

# Fields required by :func:`pack_by_key` and :func:`filter_duplicate_keys`: the key's low 32 bits and a hot-key flag.
KEY_FIELDS = [("tag", "u4"), ("crowded", "?")]


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> 32) * np.uint64(buckets) >> 32).view(np.int64)


def pack(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack records into one compressed payload per bucket."""
    order = stable_argsort(buckets)
    starts, sizes = find_runs(buckets[order])
    groups = (
        records.take(order[start : start + size]) for start, size in zip(starts, sizes)
    )
    return pack_arrays(groups, buckets[order[starts]])


def pack_arrays(arrays: Iterable[np.ndarray], buckets: np.ndarray) -> pa.RecordBatch:
    """Compress each record array into one payload.

    Numeric fields are byte-shuffled (stored by byte plane) so that unused high bytes compress away. A trailing
    field named ``bytes`` holds text, which compresses better unshuffled.
    """
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = []
    for records in arrays:
        rows = records.view(np.uint8).reshape(-1, records.itemsize)
        width = _numeric_fields_width(records.dtype)
        payloads.append(
            compress(
                rows[:, :width].T.copy().tobytes() + rows[:, width:].copy().tobytes()
            )
        )
    return pa.record_batch(
        {"bucket": buckets.astype(np.int32), "parcel": pa.array(payloads, pa.binary())}
    )


def unpack(packed: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    frames = [payload.as_buffer() for payload in packed["parcel"]]
    offsets = sizes_to_offsets(
        [zstandard.frame_content_size(frame) // dtype.itemsize for frame in frames]
    )
    rows = np.empty((offsets[-1], dtype.itemsize), np.uint8)
    width = _numeric_fields_width(dtype)
    decompress = zstandard.ZstdDecompressor().decompress
    for frame, (start, end) in zip(frames, pairwise(offsets)):
        planes, text = np.split(
            np.frombuffer(decompress(frame), np.uint8), [width * (end - start)]
        )
        rows[start:end, :width], rows[start:end, width:] = planes.reshape(
            width, -1
        ).T, text.reshape(end - start, -1)
    return rows.ravel().view(dtype)


def pack_by_key(
    keyed_records: Iterable[tuple[np.ndarray, np.ndarray]],
    buckets: int,
    at_once: int = 2**19,
) -> Iterator[pa.RecordBatch]:
    """Bucket and pack records by their 64-bit keys, in batches of about ``at_once`` records."""
    buffer, count = [], 0
    for keys, records in keyed_records:
        buffer.append((keys, records.view(np.uint8)))
        count += len(keys)
        if count >= at_once:
            yield _pack_buffered(buffer, records.dtype, buckets)
            buffer, count = [], 0
    if count:
        yield _pack_buffered(buffer, records.dtype, buckets)


def filter_duplicate_keys(records: np.ndarray) -> np.ndarray:
    """Return a bucket's records whose key is duplicated or flagged as hot, sorted by ``tag``."""
    order = stable_argsort(records["tag"])
    _, sizes = find_runs(records["tag"][order])
    return records.take(order[np.repeat(sizes > 1, sizes) | records["crowded"][order]])


def has_hot_key(records: np.ndarray) -> np.ndarray:
    """Return whether each record's key is hot in this bucket or in an upstream task. Input must be sorted by tag."""
    starts, sizes = find_runs(records["tag"])
    return np.repeat(
        (sizes > HOT_KEY_THRESHOLD)
        | np.logical_or.reduceat(records["crowded"], starts),
        sizes,
    )


def _numeric_fields_width(dtype: np.dtype) -> int:
    return dtype.fields["bytes"][1] if "bytes" in dtype.names else dtype.itemsize


def _pack_buffered(
    buffer: list[tuple[np.ndarray, np.ndarray]], dtype: np.dtype, buckets: int
) -> pa.RecordBatch:
    keys, record_bytes = map(np.concatenate, zip(*buffer))
    records = record_bytes.view(dtype)
    bucket_ids = assign_buckets(keys, buckets)
    records["tag"], records["crowded"] = keys, False
    ordered = np.sort(keys)
    hot_keys = np.unique(
        ordered[HOT_KEY_THRESHOLD:][
            ordered[HOT_KEY_THRESHOLD:] == ordered[:-HOT_KEY_THRESHOLD]
        ]
    )
    if len(hot_keys):
        hot_idx = np.flatnonzero(
            hot_keys.take(hot_keys.searchsorted(keys), mode="clip") == keys
        )
        records["crowded"][hot_idx] = True
        salted_idx = np.delete(hot_idx, np.unique(keys[hot_idx], return_index=True)[1])
        bucket_ids[salted_idx] = (bucket_ids[salted_idx] + salted_idx) % buckets
    return pack(records, bucket_ids)
