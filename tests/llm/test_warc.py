"""Tests for WARC reading and writing. All archives, including the corrupt ones, are synthetic."""

import gzip
import re
from base64 import b32encode
from hashlib import sha1
from itertools import cycle, islice

import pyarrow as pa
import pytest

from closepass.llm.queries import warc_round_trip
from closepass.llm.warc import read_warc, write_warc
from closepass.llm.warc_format import (
    FormatError,
    parse_archive,
    record_bytes,
    decode_chunked,
    zero_ended_gzip,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, write_data_folder, read_sample_table

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
CHUNKED_BODY = b"4;note=1\r\nWARC\r\nA\r\n\xff\r\n0\r\n\r\n\0!\r\n0\r\nA: b\r\n\r\n"
HTTP_RESPONSE = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n" + CHUNKED_BODY
PAYLOAD = b"WARC\xff\r\n0\r\n\r\n\0!"


def build_segments(record_id, total=len(HTTP_RESPONSE)):
    first = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "Content-Type": "application/http",
    }
    continuation = {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": record_id}
    return [
        record_bytes(first | {"WARC-Segment-Number": 1}, HTTP_RESPONSE[:20]),
        record_bytes(continuation | {"WARC-Segment-Number": 2}, HTTP_RESPONSE[20:60]),
        record_bytes(
            continuation
            | {"WARC-Segment-Number": 3, "WARC-Segment-Total-Length": total},
            HTTP_RESPONSE[60:],
        ),
    ]


def test_round_trip_preserves_pages_and_writes_duplicates_as_revisits(
    spark, sample_dir, tmp_path
):
    htmls = read_sample_table(sample_dir, "pages")["html"].to_pylist()
    htmls += [
        *EDGE_CASE_TEXTS,
        "é" * 300_000,
        "\r\n\r\nWARC/1.1\r\n0\r\n\r\n",
    ] * 2 + htmls[:1] * 100
    urls = [None, "", "http://example.org/a b\r\nWARC-Type: x", "http://example.org/ü"]
    pages = pa.table(
        [range(len(htmls)), [urls[n % 4] for n in range(len(htmls))], htmls],
        schema=PAGES_SCHEMA,
    )
    payloads = [(html or "").encode() for html in htmls]
    expected = []
    for n, payload in enumerate(payloads):
        type_and_ref = (
            ("response", None)
            if payloads.index(payload) == n
            else ("revisit", payloads.index(payload))
        )
        expected.append(
            (
                n,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_ref,
                None,
            )
        )
    assert_same_rows(
        warc_round_trip(spark, write_data_folder(tmp_path, pages=pages)), expected
    )


def test_segments_are_reassembled_across_standard_gzip_files(spark, output, tmp_path):
    rows = [(1, "http://example.org/", "🙂" * 500)] * 2 + [
        (None, None, "🙂" * 500),
        (2, None, "short"),
    ]
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).selectExpr("*", "1 AS payload")
    write_warc(pages, output, segment_bytes=200, chunk_bytes=7, records_per_file=4)
    archives = [
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "output").glob("*.warc.gz")
    ]
    assert len(archives) > 10 and all(
        re.fullmatch(rb"(?s)WARC/1\.1\r\n.*\r\n\r\n", archive) for archive in archives
    )
    result = read_warc(spark, output).selectExpr(
        "page_id", "url", "string(payload)", "segments > 1", "problem"
    )
    assert_same_rows(result, [(*row, row[0] != 2, None) for row in rows])


def test_reads_external_archives_and_reports_corrupt_records(spark, tmp_path):
    valid = build_segments("<good>")
    headers = {"warc-type": "response", "Content-Type": "application/http"}
    records = [
        *(
            valid[2],
            valid[1],
            *build_segments("<gap>")[::2],
            *build_segments("<open>")[:2],
            *build_segments("<orphan>")[1:],
        ),
        *build_segments("<long>", total=999),
        record_bytes(headers | {"WARC-Record-ID": "<cut>"}, HTTP_RESPONSE[:-20]),
        record_bytes(
            headers
            | {
                "WARC-Record-ID": "<changed>",
                "WARC-Payload-Digest": "sha1:" + "A" * 32,
            },
            HTTP_RESPONSE,
        ),
        record_bytes(
            {"WARC-Type": "resource", "WARC-Record-ID": "\r\n <folded>"}, b"as it is"
        ),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records) + valid[0][:-10])
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(valid[1] + valid[0]) + gzip.compress(valid[0])[:15]
    )
    expected = [
        ("<good>", PAYLOAD, None),
        ("<folded>", b"as it is", None),
        ("<long>", None, "wrong total length"),
    ]
    expected += [
        (record_id, None, "missing or conflicting segments")
        for record_id in ("<gap>", "<open>", "<orphan>")
    ]
    expected += [
        ("<cut>", None, "broken chunk framing"),
        ("<changed>", None, "wrong payload digest"),
    ]
    expected += [(None, None, "truncated record"), (None, None, "damaged compression")]
    assert_same_rows(
        read_warc(spark, str(tmp_path)).select("record_id", "payload", "problem"),
        expected,
    )


@pytest.mark.parametrize("whole_file_bytes", [0, 10**6])
def test_streamed_and_whole_file_reads_return_same_records(
    spark, tmp_path, whole_file_bytes
):
    nested = b"".join(build_segments("<nested>"))
    blocks = [
        b"",
        b"\r",
        b"\r\n",
        b"\r\n" * 5,
        nested,
        bytes(range(256)),
        b"\r\n\r\r\n\r\n\xff" * 30_000,
    ]
    first, *rest = build_segments("<split>")
    for n, block in enumerate(blocks):
        record = record_bytes({"WARC-Type": "resource", "WARC-Record-ID": n}, block)
        (tmp_path / f"{n}.warc.gz").write_bytes(gzip.compress(record) * 2)
    (tmp_path / "first.warc").write_bytes(first)
    (tmp_path / "rest.warc.gz").write_bytes(
        b"".join(map(gzip.compress, [*rest, first[:-5]]))
    )
    expected = [(str(n), block, None) for n, block in enumerate(blocks)] * 2
    expected += [("<split>", PAYLOAD, None), (None, None, "truncated record")]
    result = read_warc(spark, str(tmp_path), whole_file_bytes)
    assert_same_rows(result.select("record_id", "payload", "problem"), expected)


def test_records_are_parsed_lazily():
    infinite_stream = cycle(record_bytes({}, b"a\r\n\r\nb").split(b"\r\n\r\n")[:-1])
    assert [block for _, block, _ in islice(parse_archive(infinite_stream), 3)] == [
        b"a\r\n\r\nb"
    ] * 3


def test_revisits_with_same_page_id_refer_to_their_own_originals(spark, tmp_path):
    pages = pa.table(
        [[1, 2, 3, 3, 3], [None] * 5, ["a", "bb", "a", "bb", "ccc"]],
        schema=PAGES_SCHEMA,
    )
    result = warc_round_trip(spark, write_data_folder(tmp_path, pages=pages)).select(
        "page_id", "payload_bytes", "refers_to"
    )
    assert_same_rows(
        result, [(1, 1, None), (2, 2, None), (3, 1, 1), (3, 2, 2), (3, 3, None)]
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        warc_round_trip(
            spark, write_data_folder(tmp_path, pages=PAGES_SCHEMA.empty_table())
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "body",
    [
        b"",
        b"3\r\nabc\r\n",
        b"3\r\nabcd\r\n0\r\n\r\n",
        b"x\r\n",
        b"ffffffffffffffffff\r\na",
    ],
)
def test_invalid_chunk_framing_raises(body):
    with pytest.raises(FormatError):
        decode_chunked(body)


def test_large_gzip_member_ends_with_zero_byte_separator():
    member = zero_ended_gzip(bytes(2**24))
    assert member[-1] == 0 and gzip.decompress(member) == bytes(2**24)
