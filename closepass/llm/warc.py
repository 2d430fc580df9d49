"""Read and write web pages as WARC 1.1 archives (ISO 28500).

A large capture is stored as a first segment plus *continuation* records, which may span multiple files. The
reader parses each file map-side and shuffles only the segments: it groups them by origin record, sorts them by
segment number and validates their total length. It then extracts the payload from the HTTP message, decoding any
chunked transfer encoding.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline_outer,
    length,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from closepass.llm import warc_format
from closepass.llm.arrays import split_batches_by_bytes
from closepass.llm.corpus import SHUFFLE_CLEANUP_CONF, save_step
from closepass.operators.joins import salted_join
from closepass.session import using_settings
from closepass.sources import files

_BYTES_AT_ONCE = 4 * 2**20
_WHOLE_FILE_BYTES = 128 * 2**20

# Maps column names to the WARC header fields they are read from.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "warc-page-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "refers_to": "warc-refers-to",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "origin_id": "warc-segment-origin-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_HEADER_COLUMNS = ["file", *list(_FIELDS)[:-3]]


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    segment_bytes: int = 16_384,
    chunk_bytes: int = 4096,
    records_per_file: int = 4096,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` to ``*.warc.gz`` files in a new directory, one gzip member per record.

    A null html is written as an empty payload, and a null url omits the target URI. Among pages with identical
    payloads of at least ``min_revisit_bytes``, the one with the smallest id is written as a response and the rest as
    revisits of it. Rows that share an id are each written according to their own payload, and a page with a null id is
    always a response. Payloads are encoded in chunks of ``chunk_bytes``, and messages are split into segments of
    ``segment_bytes``, which bounds the file size.
    """
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    captures = pages.select(
        col("page_id").cast("long"), make_valid_utf8("url").alias("url"), payload
    )
    captures = captures.join(
        _find_revisits(captures, min_revisit_bytes), "page_id", "left"
    )

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = warc_format.RecordWriter(captured_at, segment_bytes, chunk_bytes)
        for batch in split_batches_by_bytes(batches, _BYTES_AT_ONCE, "payload"):
            records = (
                record
                for page in batch.to_pylist()
                for record in writer.records(**page)
            )
            members = [warc_format.zero_ended_gzip(record)[:-1] for record in records]
            yield pa.record_batch({"value": pa.array(members, pa.binary())})

    # Spark's text writer commits files safely on any file system. The line separator supplies each member's last byte.
    members = captures.mapInArrow(serialize, "value binary").select(
        col("value").cast("string")
    )
    with using_settings(pages.sparkSession, SHUFFLE_CLEANUP_CONF):
        members.write.option("maxRecordsPerFile", records_per_file).text(
            output_dir, compression="none", lineSep="\0"
        )
    for path in files.glob(pages.sparkSession, f"{output_dir}/part-*.txt"):
        files.rename(pages.sparkSession, path, f"{path.removesuffix('.txt')}.warc.gz")


def read_warc(
    spark: SparkSession, path: str, whole_file_bytes: int = _WHOLE_FILE_BYTES
) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files at ``path``, returning one row per logical record.

    The columns are ``file``, ``record_id``, ``record_type``, ``page_id``, ``url``, ``captured_at``, ``refers_to``,
    ``content_type``, ``payload_digest`` (Base32 SHA-1), ``segments``, ``payload`` and ``problem``. A corrupt record
    has a null payload and an error message in ``problem``; a truncated file ends with one such error row. A revisit
    has the digest of the referenced payload, and an empty payload.

    Compressed files larger than ``whole_file_bytes`` are streamed, so they can be any size. Spark decompresses them,
    so corrupt compression fails the job instead of producing an error row. An uncompressed file must fit in one task.
    """
    records = read_records(spark, path, whole_file_bytes)
    unsegmented = records.where("segment IS NULL").select(
        *_HEADER_COLUMNS, lit(1).alias("segments"), "block", "problem"
    )
    logical_records = unsegmented.unionByName(
        reassemble_segments(records.where("segment IS NOT NULL"))
    )
    return logical_records.mapInArrow(
        _extract_payloads, logical_records.withColumnRenamed("block", "payload").schema
    )


def read_records(
    spark: SparkSession, path: str, whole_file_bytes: int = _WHOLE_FILE_BYTES
) -> DataFrame:
    """Read the physical records, each with its ``block`` and any segment metadata."""
    string_fields = ", ".join(
        f"{name} string" for name in ["file", *_FIELDS, "problem"]
    )
    records = _read_file_chunks(spark, path, whole_file_bytes).mapInArrow(
        _parse_batches, f"{string_fields}, block binary"
    )
    return records.withColumns(
        {
            name: col(name).try_cast("long")
            for name in ("page_id", "segment", "total_length")
        }
    )


def reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate segments into one record per first segment, deduplicating repeated continuations."""
    grouped = segments.groupBy(coalesce("origin_id", "record_id").alias("origin")).agg(
        collect_list(when(col("segment") == 1, struct(*_HEADER_COLUMNS))).alias(
            "headers"
        ),
        array_distinct(sort_array(collect_list(struct("segment", "block")))).alias(
            "parts"
        ),
        F.max("total_length").alias("total_length"),
    )
    is_contiguous = col("parts.segment") == sequence(lit(1).cast("long"), size("parts"))
    is_complete = is_contiguous & col("total_length").isNotNull()
    length_matches = length("block") == col("total_length")
    problem = when(~is_complete, "missing or conflicting segments").when(
        ~length_matches, "wrong total length"
    )
    return (
        grouped.withColumn("block", _concat_blocks(col("parts.block")))
        .withColumns({"segments": size("parts"), "problem": problem})
        .select(inline_outer("headers"), "origin", "segments", "block", "problem")
        .withColumn("record_id", col("origin"))
        .drop("origin")
    )


def _read_file_chunks(
    spark: SparkSession, path: str, whole_file_bytes: int
) -> DataFrame:
    """Read ``(file, piece)`` rows. Gzip files are not splittable, so one task gets all of a file's chunks in order."""
    is_streamed = col("_metadata.file_name").endswith(".gz") & (
        col("_metadata.file_size") > whole_file_bytes
    )
    whole_files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    ).where(~is_streamed)
    chunks = spark.read.text(
        path, lineSep=warc_format.SEPARATOR.decode(), pathGlobFilter="*.warc.gz"
    ).where(is_streamed)
    file = col("_metadata.file_path").alias("file")
    return whole_files.select(file, col("content").alias("piece")).union(
        chunks.select(file, col("value").cast("binary"))
    )


def _concat_blocks(blocks: Column) -> Column:
    return array_join(blocks.cast("array<string>"), "").cast("binary")


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``originals`` per ``page_id``: the lowest page id and digest of each payload shared with a smaller id."""
    eligible = captures.where(
        col("page_id").isNotNull() & (length("payload") >= min_bytes)
    )
    digests = save_step(
        eligible.select("page_id", unhex(sha2("payload", 256)).alias("digest"))
    )
    originals = digests.groupBy("digest").agg(F.min("page_id").alias("original"))
    duplicates = salted_join(digests, originals, ["digest"]).where("page_id > original")
    return duplicates.groupBy("page_id").agg(
        collect_set(struct(col("original").alias("page_id"), "digest")).alias(
            "originals"
        )
    )


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        dict.fromkeys(["file", *_FIELDS, "problem"], pa.string())
        | {"block": pa.binary()}
    )
    rows, buffered_bytes = [], 0
    chunks = (
        pair
        for batch in batches
        for pair in zip(batch["file"].to_pylist(), batch["piece"])
    )
    for file, file_chunks in groupby(chunks, itemgetter(0)):
        for fields, block, problem in warc_format.parse_archive(
            chunk.as_py() for _, chunk in file_chunks
        ):
            header = {column: fields.get(field) for column, field in _FIELDS.items()}
            rows.append(header | {"file": file, "problem": problem, "block": block})
            buffered_bytes += len(block)
            if buffered_bytes >= _BYTES_AT_ONCE:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _extract_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _BYTES_AT_ONCE, "block"):
        records = batch.select(
            ["record_type", "content_type", "payload_digest", "block", "problem"]
        ).to_pylist()
        payloads, digests, problems = zip(
            *(_extract_verified_payload(**record) for record in records)
        )
        columns = {name: batch[name] for name in [*_HEADER_COLUMNS, "segments"]}
        columns["payload_digest"] = pa.array(digests, pa.string())
        columns["payload"], columns["problem"] = pa.array(
            payloads, pa.binary()
        ), pa.array(problems, pa.string())
        yield pa.record_batch(columns)


def _extract_verified_payload(
    record_type: str | None,
    content_type: str | None,
    payload_digest: str | None,
    block: bytes,
    problem: str | None,
) -> tuple[bytes | None, str | None, str | None]:
    """Extract a record's payload and verify its digest, returning ``(payload, digest, problem)``."""
    expected_digest = warc_format.parse_sha1_digest(payload_digest)
    if problem:
        return None, expected_digest, problem
    if record_type == "revisit":
        return b"", expected_digest, None
    try:
        raw_body, payload = (
            warc_format.extract_http_body(block)
            if "application/http" in (content_type or "")
            else (block, block)
        )
    except warc_format.FormatError as error:
        return None, expected_digest, str(error)
    digest = warc_format.sha1_base32(payload)
    # Some crawlers compute the digest over the raw body, including the chunk framing.
    if expected_digest not in (
        None,
        digest,
    ) and expected_digest != warc_format.sha1_base32(raw_body):
        return None, expected_digest, "wrong payload digest"
    return payload, digest, None
