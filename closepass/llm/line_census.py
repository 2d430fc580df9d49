"""First pass of line deduplication: count word frequencies and flag exact duplicates of earlier lines."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from xxhash import xxh3_128_intdigest, xxh32_intdigest

from closepass.llm import parcels
from closepass.llm.arrays import split_batches_by_bytes, find_runs, expand_counts
from closepass.llm.corpus import group_by_bucket, save_step
from closepass.llm.line_signatures import (
    MAX_LINES_PER_BATCH,
    frequency_levels,
    line_hashes,
    word_hashes,
)
from closepass.session import shuffle_partitions

_BYTES_AT_ONCE = 2**19
_LINES_PER_SENDING = 2**18
_COUNTER_SLICES = 64

_COUNTER_DTYPE = np.dtype([("count", "i8")])
_LINE_DTYPE = np.dtype(
    [
        ("line", "i8"),
        ("check", "u4"),
        ("doc_id", "i8"),
        ("number", "i4"),
        ("is_copy", "?"),
    ]
)


@dataclass(frozen=True)
class CorpusStats:
    # doc_id, number, line (its hash) and is_copy for every non-blank line. Duplicates are detected using 96 hash bits.
    lines: DataFrame
    # The frequency level of each hashed word counter, and the total word count.
    word_levels: np.ndarray
    words: int


def compute_corpus_stats(texts: DataFrame, counter_bits: int) -> CorpusStats:
    counters = max(2**counter_bits, _COUNTER_SLICES)
    # Size each bucket to hold about one input partition's worth of lines.
    buckets = max(shuffle_partitions(texts.sparkSession), texts.rdd.getNumPartitions())
    packed_df = save_step(
        texts.mapInArrow(
            partial(_emit_lines_and_word_counts, counters, buckets),
            parcels.PACKED_SCHEMA,
        )
    )

    def merge_word_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = (
            parcels.unpack(batch[n : n + 1], _COUNTER_DTYPE)
            for batch in batches
            for n in range(len(batch))
        )
        counts = sum(counter_slice["count"] for counter_slice in partial_counts)
        yield pa.record_batch(
            {
                "bucket": [key[0].as_py()],
                "levels": [frequency_levels(counts).tobytes()],
                "words": [counts.sum()],
            }
        )

    def mark_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        lines = _mark_duplicates(parcels.unpack(bucket, _LINE_DTYPE))
        return pa.table(
            {
                name: lines[name].copy()
                for name in ("doc_id", "number", "line", "is_copy")
            }
        )

    is_counter = col("bucket") < 0
    totals = (
        packed_df.where(is_counter)
        .groupBy("bucket")
        .applyInArrow(merge_word_counts, "bucket long, levels binary, words long")
    )
    slices = sorted(totals.collect())
    schema = "doc_id long, number int, line long, is_copy boolean"
    lines = group_by_bucket(packed_df.where(~is_counter)).applyInArrow(
        mark_bucket_duplicates, schema
    )
    levels = np.frombuffer(
        b"".join(row.levels for row in slices) or bytes(counters), np.uint8
    )
    return CorpusStats(save_step(lines), levels, sum(row.words for row in slices))


def distinct_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, ...]]:
    """Yield batches of lines, skipping those this task has seen recently (best-effort deduplication)."""
    seen = set()
    for batch in split_batches_by_bytes(batches, _BYTES_AT_ONCE):
        lines = b"\n".join(_texts_as_bytes(batch)).split(b"\n")
        unseen = {
            digest: line
            for line in lines
            if (digest := xxh3_128_intdigest(line)) not in seen
        }
        yield from batched(unseen.values(), MAX_LINES_PER_BATCH)
        if len(seen) > _LINES_PER_SENDING:
            seen.clear()
        seen.update(unseen)


def _emit_lines_and_word_counts(
    counters: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield packed line records, followed by word counter slices under negative bucket IDs."""
    counts, buffer = np.zeros(counters, np.int64), []
    for batch in split_batches_by_bytes(batches, _BYTES_AT_ONCE):
        texts = _texts_as_bytes(batch)
        text = b"\n".join(texts)
        np.add.at(counts, word_hashes(text)[1].view(np.int64) & (counters - 1), 1)
        buffer.append(
            _line_records(batch["doc_id"].to_numpy(), texts, text.split(b"\n"))
        )
        if sum(map(len, buffer)) >= _LINES_PER_SENDING:
            yield _pack_lines(np.concatenate(buffer), buckets)
            buffer = []
    if buffer:
        yield _pack_lines(np.concatenate(buffer), buckets)
    if counts.any():
        yield parcels.pack_arrays(
            np.split(counts.view(_COUNTER_DTYPE), _COUNTER_SLICES),
            np.arange(-_COUNTER_SLICES, 0),
        )


def _texts_as_bytes(batch: pa.RecordBatch) -> list[bytes]:
    return batch["text"].cast(pa.large_binary()).to_pylist()


def _line_records(
    doc_ids: np.ndarray, texts: list[bytes], lines: list[bytes]
) -> np.ndarray:
    records = np.zeros(len(lines), _LINE_DTYPE)
    row_indices, records["number"] = expand_counts(
        np.array([text.count(b"\n") + 1 for text in texts])
    )
    records["doc_id"], records["line"] = doc_ids[row_indices], line_hashes(lines)
    records["check"] = list(map(xxh32_intdigest, lines))
    return records.take(
        [index for index, line in enumerate(lines) if line and not line.isspace()]
    )


def _pack_lines(lines: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Pack lines into hash buckets. Local duplicates are already resolved, so spread them round-robin to avoid skew."""
    lines = _mark_duplicates(lines)
    bucket_ids = parcels.assign_buckets(lines["line"].astype(np.uint64), buckets)
    return parcels.pack(
        lines, np.where(lines["is_copy"], np.arange(len(lines)) % buckets, bucket_ids)
    )


def _mark_duplicates(lines: np.ndarray) -> np.ndarray:
    lines = lines.take(
        np.lexsort([lines[name] for name in ("number", "doc_id", "check", "line")])
    )
    starts, sizes = find_runs(lines[["line", "check"]])
    first_occurrences = lines.take(np.repeat(starts, sizes))
    lines["is_copy"] |= (lines["doc_id"] != first_occurrences["doc_id"]) | (
        lines["number"] != first_occurrences["number"]
    )
    return lines
